WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
)
SELECT id, (id IN (SELECT id FROM due))::BIGINT AS messages,
    CASE WHEN id IN (SELECT id FROM due) THEN 'IN_PROGRESS' ELSE run_status END AS run_status,
    CASE WHEN id IN (SELECT id FROM due) THEN TIMESTAMP '2024-02-01 00:00:00'
        ELSE run_date END AS run_date,
    updated_at
FROM voc_master
