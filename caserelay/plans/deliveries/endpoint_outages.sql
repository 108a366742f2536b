WITH finished AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
),
bad_hours AS (
    SELECT date_trunc('hour', started_at) AS hour_start FROM finished
    GROUP BY hour_start
    HAVING count(*) FILTER (NOT ok) * 2 > count(*)
),
beginnings AS (
    SELECT hour_start AS outage_start FROM bad_hours
    WHERE hour_start - INTERVAL 1 HOUR NOT IN (SELECT hour_start FROM bad_hours)
)
SELECT outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end, count(*) AS attempts,
    count(*) FILTER (NOT ok) AS failures,
    count(DISTINCT voc_master_id) FILTER (NOT ok) AS cases_hit
FROM finished
JOIN bad_hours ON hour_start = date_trunc('hour', started_at)
ASOF JOIN beginnings ON hour_start >= outage_start
GROUP BY outage_start
