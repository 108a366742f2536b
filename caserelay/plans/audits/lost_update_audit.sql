WITH finished AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
),
last_success AS (
    SELECT DISTINCT ON (voc_master_id) * FROM finished
    WHERE ok
    ORDER BY voc_master_id, started_at DESC, attempt_id DESC
)
SELECT id, voc_no, attempt_id, started_at, updated_at,
    (epoch_us(updated_at) - epoch_us(started_at)) // 1000 AS missed_by_ms
FROM voc_master
JOIN last_success ON voc_master_id = id
WHERE voc_no LIKE 'C%' AND run_status = 'COMPLETE' AND run_date >= updated_at
  AND updated_at > started_at
