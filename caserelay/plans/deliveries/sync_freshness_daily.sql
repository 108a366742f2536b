WITH successes AS (
    SELECT DISTINCT ON (voc_master_id, started_at) * FROM delivery_attempts
    WHERE finished_at IS NOT NULL AND http_status BETWEEN 200 AND 299
    ORDER BY voc_master_id, started_at, attempt_id
)
SELECT updated_at::DATE AS edit_day, count(*) AS edits,
    count(*) FILTER (finished_at <= updated_at + INTERVAL 1 HOUR) AS on_time,
    count(finished_at) - on_time AS late, edits - count(finished_at) AS undelivered,
    on_time / edits AS on_time_share
FROM (SELECT DISTINCT * FROM case_changes)
ASOF LEFT JOIN successes ON id = voc_master_id AND updated_at <= started_at
WHERE op IN ('INSERT', 'UPDATE') AND id IS NOT NULL AND updated_at IS NOT NULL AND voc_no LIKE 'C%'
GROUP BY edit_day
