SELECT id, voc_no, run_date AS claimed_at, TIMESTAMP '2024-02-01 00:00:00' AS run_date,
    run_status, json_object('vocMasterId', id, 'vocNo', voc_no)::VARCHAR AS payload
FROM voc_master c
WHERE run_status = 'IN_PROGRESS' AND c.run_date < TIMESTAMP '2024-01-31 23:45:00'
