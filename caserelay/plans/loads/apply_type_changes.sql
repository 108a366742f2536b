WITH first_mapping AS (
    SELECT DISTINCT ON (request_type_id, topic_id, issue_id, sub_issue_id)
        request_type_id AS request_type, topic_id AS topic, issue_id AS issue,
        sub_issue_id AS sub_issue, id AS mapping_id, cc_code, updated_at AS mapped_at,
        concat_ws(' > ', request_type_name, topic_name, issue_name, sub_issue_name) AS path
    FROM voc_mapping
    ORDER BY request_type_id, topic_id, issue_id, sub_issue_id, id
),
approved AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_type_change_request
    WHERE status = 'APPROVED' AND approved_at IS NOT NULL
    ORDER BY voc_master_id, approved_at DESC, id DESC
),
moved AS (
    SELECT c.id, r.id AS request_id, new_request_type_id AS request_type, new_topic_id AS topic,
        new_issue_id AS issue, new_sub_issue_id AS sub_issue,
        greatest(c.updated_at, approved_at) AS updated_at, cc_code AS old_cc_code
    FROM voc_master c
    LEFT JOIN first_mapping USING (request_type, topic, issue, sub_issue)
    JOIN approved r ON r.voc_master_id = c.id
)
SELECT moved.*, cc_code AS new_cc_code
FROM moved
LEFT JOIN first_mapping USING (request_type, topic, issue, sub_issue)
