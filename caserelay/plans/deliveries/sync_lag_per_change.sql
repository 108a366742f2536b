WITH finished AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
),
edits AS (
    SELECT DISTINCT * FROM case_changes
    WHERE op IN ('INSERT', 'UPDATE') AND id IS NOT NULL AND updated_at IS NOT NULL
),
successes AS (
    SELECT DISTINCT ON (voc_master_id, started_at) * FROM finished
    WHERE ok
    ORDER BY voc_master_id, started_at, attempt_id
)
SELECT change_id, id, updated_at, attempt_id, finished_at AS delivered_at,
    (epoch_us(finished_at) - epoch_us(updated_at)) // 1000 AS lag_ms
FROM edits
ASOF LEFT JOIN successes ON id = voc_master_id AND updated_at <= started_at
WHERE voc_no LIKE 'C%'
