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
    SELECT *, lag(attempt_id) OVER w AS previous_attempt_id,
        lag(started_at) OVER w AS previous_start, lag(message_seq) OVER w AS previous_seq
    FROM finished
    WHERE ok
    WINDOW w AS (PARTITION BY voc_master_id ORDER BY started_at, attempt_id)
)
SELECT attempt_id, voc_master_id, previous_attempt_id,
    (epoch_us(started_at) - epoch_us(previous_start)) // 1000 AS gap_ms,
    message_seq = previous_seq AS same_message
FROM successes
WHERE previous_attempt_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM edits
    WHERE id = voc_master_id AND updated_at > previous_start AND updated_at <= started_at
)
