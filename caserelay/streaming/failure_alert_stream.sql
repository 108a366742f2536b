WITH finished AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
),
placed AS (
    SELECT ok,
        time_bucket(INTERVAL 5 MINUTE, finished_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM finished
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS attempts,
    count(*) FILTER (NOT ok) AS failures, failures / attempts AS failure_share
FROM placed
GROUP BY window_start
HAVING attempts >= 3 AND failures * 2 > attempts
