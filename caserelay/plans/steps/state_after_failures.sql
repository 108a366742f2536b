WITH last_finished AS (
    SELECT DISTINCT ON (voc_master_id) *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
    ORDER BY voc_master_id, finished_at DESC, attempt_id DESC
),
settled AS (
    SELECT id, finished_at FROM voc_master
    JOIN last_finished ON voc_master_id = id
    WHERE run_status = 'IN_PROGRESS' AND (run_date IS NULL OR run_date < finished_at) AND NOT ok
)
SELECT id, finished_at AS run_date, 'ERROR' AS run_status FROM settled
UNION ALL
SELECT id, run_date, run_status FROM voc_master ANTI JOIN settled USING (id)
