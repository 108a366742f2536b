WITH edits AS (
    SELECT DISTINCT * FROM case_changes
    WHERE op IN ('INSERT', 'UPDATE') AND id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT change_id, id, c.voc_no, c.run_date, e.updated_at, e.received_at
FROM edits e
JOIN voc_master c USING (id)
WHERE c.voc_no LIKE 'C%' AND c.run_status = 'COMPLETE'
  AND e.updated_at > c.updated_at AND e.updated_at <= c.run_date
