WITH first_mapping AS (
    SELECT DISTINCT ON (request_type_id, topic_id, issue_id, sub_issue_id)
        request_type_id AS request_type, topic_id AS topic, issue_id AS issue,
        sub_issue_id AS sub_issue, id AS mapping_id, cc_code, updated_at AS mapped_at,
        concat_ws(' > ', request_type_name, topic_name, issue_name, sub_issue_name) AS path
    FROM voc_mapping
    ORDER BY request_type_id, topic_id, issue_id, sub_issue_id, id
)
SELECT ['topic', 'request_type', NULL, 'total'][grouping(request_type, topic) + 1] AS grain,
    request_type, topic, count(*) AS cases,
    count(*) FILTER (
        run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS')
    ) AS due_cases,
    count(*) FILTER (run_status = 'ERROR') AS failed_cases,
    count(*) FILTER (coalesce(cc_code, '') = '') AS uncoded_cases,
    (cases - due_cases) / cases AS in_sync_share
FROM voc_master
LEFT JOIN first_mapping USING (request_type, topic, issue, sub_issue)
WHERE voc_no LIKE 'C%'
GROUP BY ROLLUP (request_type, topic)
HAVING count(*) > 0
