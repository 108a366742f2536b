WITH paths AS (
    SELECT request_type, topic, issue, sub_issue, count(DISTINCT c.id) AS cases,
        count(DISTINCT m.id) AS mapping_rows,
        count(DISTINCT cc_code) FILTER (cc_code <> '') AS codes
    FROM voc_master c
    LEFT JOIN voc_mapping m ON m.request_type_id = c.request_type AND m.topic_id = c.topic
        AND m.issue_id = c.issue AND m.sub_issue_id = c.sub_issue
    WHERE voc_no LIKE 'C%'
    GROUP BY ALL
)
SELECT request_type, topic, issue, sub_issue,
    CASE WHEN request_type || topic || issue || sub_issue IS NULL THEN 'incomplete_path'
         WHEN mapping_rows = 0 THEN 'unmapped'
         WHEN codes = 0 THEN 'no_code'
         WHEN codes > 1 THEN 'ambiguous'
         WHEN mapping_rows > 1 THEN 'repeated' END AS problem,
    cases, mapping_rows, codes
FROM paths
WHERE problem IS NOT NULL
