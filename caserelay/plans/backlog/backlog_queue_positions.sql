WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
)
SELECT id, voc_no, updated_at, row_number() OVER (ORDER BY updated_at, id) AS queue_position,
    TIMESTAMP '2024-02-01 00:00:00' + to_minutes((queue_position - 1) // 5) AS tick_at
FROM due
