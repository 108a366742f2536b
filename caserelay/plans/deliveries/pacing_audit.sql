SELECT attempt_id, worker, lag(attempt_id) OVER w AS previous_attempt_id,
    (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) // 1000 AS gap_ms,
    gap_ms < 10000 AS too_soon,
    coalesce(started_at < lag(finished_at) OVER w, false) AS overlapped
FROM (SELECT DISTINCT * FROM delivery_attempts)
WINDOW w AS (PARTITION BY worker ORDER BY started_at, attempt_id)
QUALIFY too_soon OR overlapped
