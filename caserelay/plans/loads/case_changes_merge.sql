WITH versions AS (
    SELECT id, voc_no, status, request_type, topic, issue, sub_issue, updated_at,
        'STORED' AS op, NULL AS change_id
    FROM voc_master
    UNION ALL
    SELECT id, voc_no, status, request_type, topic, issue, sub_issue, updated_at, op, change_id
    FROM case_changes
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL AND updated_at IS NOT NULL
      AND length(voc_no) <= 15 AND length(status) <= 50
),
winners AS (
    SELECT DISTINCT ON (id) * FROM versions
    ORDER BY id, updated_at DESC, op = 'STORED' DESC, change_id DESC
)
SELECT w.* EXCLUDE (op, change_id), c.run_date, c.run_status,
    CASE WHEN op = 'STORED' THEN 'kept'
         WHEN c.id IS NULL THEN 'inserted'
         ELSE 'updated' END AS outcome
FROM winners w
LEFT JOIN voc_master c ON c.id = w.id
WHERE op <> 'DELETE'
