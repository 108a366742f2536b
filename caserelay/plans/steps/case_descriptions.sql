WITH first_mapping AS (
    SELECT DISTINCT ON (request_type_id, topic_id, issue_id, sub_issue_id)
        request_type_id AS request_type, topic_id AS topic, issue_id AS issue,
        sub_issue_id AS sub_issue, id AS mapping_id, cc_code, updated_at AS mapped_at,
        concat_ws(' > ', request_type_name, topic_name, issue_name, sub_issue_name) AS path
    FROM voc_mapping
    ORDER BY request_type_id, topic_id, issue_id, sub_issue_id, id
)
SELECT id, coalesce(path, '') AS "desc"
FROM voc_master
LEFT JOIN first_mapping USING (request_type, topic, issue, sub_issue)
