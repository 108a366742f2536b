WITH stays AS (
    SELECT * FROM voc_tracking
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY voc_master_id ORDER BY created_at, id
    )
),
successions AS (
    SELECT voc_master_id, status AS from_status, lead(status) OVER w AS to_status,
        epoch_us(lead(created_at) OVER w) - epoch_us(created_at) AS micros
    FROM stays
    WINDOW w AS (PARTITION BY voc_master_id ORDER BY created_at, id)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT voc_master_id) AS cases,
    avg(micros) / 3.6e9 AS mean_hours, max(micros) / 3.6e9 AS max_hours
FROM successions
WHERE to_status IS NOT NULL
GROUP BY ALL
