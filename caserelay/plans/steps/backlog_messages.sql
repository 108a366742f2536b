WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
)
SELECT row_number() OVER (ORDER BY updated_at, id) AS seq,
    TIMESTAMP '2024-02-01 00:00:00' AS enqueued_at,
    json_object('vocMasterId', id, 'vocNo', voc_no)::VARCHAR AS payload
FROM due
