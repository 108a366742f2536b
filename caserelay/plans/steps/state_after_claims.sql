WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
)
SELECT id, TIMESTAMP '2024-02-01 00:00:00' AS run_date, 'IN_PROGRESS' AS run_status FROM due
UNION ALL
SELECT id, run_date, run_status FROM voc_master ANTI JOIN due USING (id)
