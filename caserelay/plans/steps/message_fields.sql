SELECT seq, enqueued_at,
    CASE WHEN json_valid(payload) THEN payload ->> '$.vocMasterId' END AS raw_id,
    CASE WHEN json_valid(payload) THEN payload ->> '$.vocNo' END AS raw_voc_no
FROM queue_messages
