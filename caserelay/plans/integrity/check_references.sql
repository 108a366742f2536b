WITH to_cases AS (
    SELECT 'voc_detail', 'voc_master_id', voc_master_id
        FROM voc_detail
    UNION ALL SELECT 'voc_tracking', 'voc_master_id', voc_master_id
        FROM voc_tracking
    UNION ALL SELECT 'voc_type_change_request', 'voc_master_id', voc_master_id
        FROM voc_type_change_request
    UNION ALL SELECT 'voc_master', 'main_voc_master_id', main_voc_master_id
        FROM voc_master
    UNION ALL SELECT 'voc_master', 'source_complaint_id', source_complaint_id
        FROM voc_master
),
to_categories AS (
    SELECT 'voc_master', 'sub_issue', sub_issue
        FROM voc_master
    UNION ALL SELECT 'voc_mapping', 'sub_issue_id', sub_issue_id
        FROM voc_mapping
    UNION ALL SELECT 'voc_type_change_request', 'new_sub_issue_id', new_sub_issue_id
        FROM voc_type_change_request
    UNION ALL SELECT 'voc_categories', 'parent_id', parent_id
        FROM voc_categories
)
SELECT *, count(*) AS orphan_rows
FROM (
    SELECT * FROM to_cases AS links(table_name, column_name, missing_key)
    ANTI JOIN voc_master ON id = missing_key
    UNION ALL
    SELECT * FROM to_categories AS links(table_name, column_name, missing_key)
    ANTI JOIN voc_categories ON id = missing_key
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
