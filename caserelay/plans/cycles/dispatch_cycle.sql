WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
)
SELECT id, row_number() OVER (ORDER BY updated_at, id)::INTEGER AS pick_no, voc_no, updated_at,
    'IN_PROGRESS' AS run_status, TIMESTAMP '2024-02-01 00:00:00' AS run_date,
    json_object('vocMasterId', id, 'vocNo', voc_no)::VARCHAR AS payload
FROM due
QUALIFY pick_no <= 5
