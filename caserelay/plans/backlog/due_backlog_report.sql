WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
)
SELECT
    CASE WHEN run_status = 'ERROR' THEN 'failed'
         WHEN run_status = 'IN_PROGRESS' THEN 'in_flight'
         WHEN run_date IS NULL THEN 'never_sent'
         ELSE 'changed' END AS reason,
    status, count(*) AS cases, count(*) FILTER (is_deleted) AS soft_deleted,
    min(updated_at) AS oldest_updated_at,
    avg(greatest(epoch_us(TIMESTAMP '2024-02-01 00:00:00') - epoch_us(updated_at), 0)) / 3.6e9
        AS mean_wait_hours
FROM due
GROUP BY ALL
