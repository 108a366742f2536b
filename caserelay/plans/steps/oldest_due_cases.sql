WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
)
SELECT id, voc_no, updated_at FROM due ORDER BY updated_at, id LIMIT 5
