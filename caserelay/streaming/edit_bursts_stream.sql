WITH edits AS (
    SELECT DISTINCT * FROM case_changes
    WHERE op IN ('INSERT', 'UPDATE') AND id IS NOT NULL AND updated_at IS NOT NULL
),
gaps AS (
    SELECT *,
        updated_at - lag(updated_at) OVER (PARTITION BY id ORDER BY updated_at, change_id) AS gap
    FROM edits
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 60 SECOND)
            OVER (PARTITION BY id ORDER BY updated_at, change_id) AS burst_no
    FROM gaps
)
SELECT id, min(updated_at) AS burst_start, max(updated_at) AS burst_end, count(*) AS edits,
    last(change_id ORDER BY updated_at, change_id) AS last_change_id,
    last(status ORDER BY updated_at, change_id) AS last_status
FROM numbered
GROUP BY id, burst_no
