WITH interrupted AS (
    SELECT id FROM voc_master
    JOIN (
        SELECT DISTINCT ON (voc_master_id) * FROM delivery_attempts
        ORDER BY voc_master_id, started_at DESC, attempt_id DESC
    ) ON voc_master_id = id
    WHERE run_status = 'IN_PROGRESS' AND finished_at IS NULL
)
SELECT id, NULL::TIMESTAMP AS run_date, NULL::VARCHAR AS run_status FROM interrupted
UNION ALL
SELECT id, run_date, run_status FROM voc_master ANTI JOIN interrupted USING (id)
