WITH checked AS (
    SELECT 'voc_master' AS table_name, id AS row_key, id, voc_no, status, created_at, updated_at,
        run_status, []::VARCHAR[] AS omitted
    FROM voc_master
    UNION
    SELECT 'case_changes', change_id::VARCHAR, id, voc_no, status, created_at, updated_at,
        NULL, coalesce(omitted, [])
    FROM case_changes
),
tests AS (
    SELECT table_name, row_key, unnest([
        ('id', 'required', id IS NULL),
        ('voc_no', 'required', voc_no IS NULL),
        ('status', 'required', status IS NULL),
        ('created_at', 'required', created_at IS NULL AND NOT list_contains(omitted, 'created_at')),
        ('updated_at', 'required', updated_at IS NULL AND NOT list_contains(omitted, 'updated_at')),
        ('voc_no', 'too_long', length(voc_no) > 15),
        ('status', 'too_long', length(status) > 50),
        ('run_status', 'too_long', length(run_status) > 20),
        ('run_status', 'unknown_value', run_status NOT IN ('ERROR', 'IN_PROGRESS', 'COMPLETE'))
    ]) AS test
    FROM checked
)
SELECT table_name, row_key, test[1] AS column_name, test[2] AS rule_name
FROM tests
WHERE test[3]
