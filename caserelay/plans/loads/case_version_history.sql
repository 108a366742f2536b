WITH writes AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at, change_id) AS valid_to
    FROM (SELECT DISTINCT * FROM case_changes)
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT change_id, id,
    row_number() OVER (PARTITION BY id ORDER BY updated_at, change_id) AS version_no,
    voc_no, status, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM writes
WHERE op <> 'DELETE'
