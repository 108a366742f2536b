SELECT seq, enqueued_at, enqueued_at + INTERVAL 15 MINUTE AS deadline, payload
FROM queue_messages
WHERE NOT EXISTS (
    SELECT 1 FROM delivery_attempts
    WHERE message_seq = seq AND started_at BETWEEN enqueued_at AND enqueued_at + INTERVAL 15 MINUTE
)
