WITH first_mapping AS (
    SELECT DISTINCT ON (request_type_id, topic_id, issue_id, sub_issue_id)
        request_type_id AS request_type, topic_id AS topic, issue_id AS issue,
        sub_issue_id AS sub_issue, id AS mapping_id, cc_code, updated_at AS mapped_at,
        concat_ws(' > ', request_type_name, topic_name, issue_name, sub_issue_name) AS path
    FROM voc_mapping
    ORDER BY request_type_id, topic_id, issue_id, sub_issue_id, id
),
first_status AS (
    SELECT DISTINCT ON (status_en) status_en, id AS status_id, cc_maping
    FROM voc_status
    ORDER BY status_en, id
),
latest_note AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_tracking
    ORDER BY voc_master_id, created_at DESC, id DESC
)
SELECT c.id, c.voc_no, cc_code, coalesce(path, '') AS "desc", c.status, cc_maping,
    n.detail, n.created_at
FROM voc_master c
LEFT JOIN first_mapping USING (request_type, topic, issue, sub_issue)
LEFT JOIN first_status ON status_en = c.status
LEFT JOIN latest_note n ON n.voc_master_id = c.id
