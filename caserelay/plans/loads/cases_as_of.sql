SELECT id, count(*) FILTER (op <> 'DELETE') OVER (PARTITION BY id) AS version_no,
    voc_no, status, updated_at AS valid_from
FROM (SELECT DISTINCT * FROM case_changes)
WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL
  AND updated_at <= TIMESTAMP '2024-02-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC) = 1
    AND op <> 'DELETE'
