WITH waits AS (
    SELECT date_trunc('hour', enqueued_at) AS entered,
        CASE WHEN count(started_at) > 0
            THEN date_trunc('hour', greatest(min(started_at), enqueued_at)) END AS taken_in
    FROM queue_messages
    LEFT JOIN delivery_attempts ON message_seq = seq
    GROUP BY seq, enqueued_at
),
clock_hours AS (
    SELECT unnest(generate_series(min(entered), max(coalesce(taken_in, entered)), INTERVAL 1 HOUR))
        AS hour_start
    FROM waits
)
SELECT hour_start,
    (SELECT count(*) FROM waits WHERE entered = hour_start) AS enqueued,
    (SELECT count(*) FROM waits WHERE entered = hour_start AND taken_in IS NULL) AS never_served,
    (SELECT count(*) FROM waits WHERE taken_in = hour_start) AS taken,
    (
        SELECT count(*) FROM waits WHERE entered <= hour_start AND taken_in > hour_start
    ) AS waiting_at_end
FROM clock_hours
