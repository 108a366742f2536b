WITH inserts AS (
    SELECT DISTINCT * FROM case_changes WHERE op = 'INSERT'
),
key_values AS (
    SELECT 'insert_id' AS rule_name, id AS key_value FROM inserts
    UNION ALL
    SELECT 'case_number', voc_no
    FROM (SELECT id, voc_no FROM voc_master UNION SELECT id, voc_no FROM inserts)
    WHERE id IS NOT NULL
    UNION ALL SELECT 'tracking_id', id FROM voc_tracking
    UNION ALL SELECT 'detail_case', voc_master_id FROM voc_detail
    UNION ALL SELECT 'status_name', status_en FROM voc_status
    UNION ALL
    SELECT 'mapping_path',
        request_type_id || '/' || topic_id || '/' || issue_id || '/' || sub_issue_id
    FROM voc_mapping
)
SELECT rule_name, key_value, count(*) AS occurrences
FROM key_values
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
