WITH messages AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN payload ->> '$.vocMasterId' END AS raw_id,
        CASE WHEN regexp_full_match(raw_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN lower(raw_id) END AS case_id
    FROM queue_messages
)
SELECT date_trunc('hour', enqueued_at) AS hour_start, count(*) AS messages,
    count(*) - count(case_id) AS unusable, count(case_id) - count(id) AS ghosts,
    count(id) AS known, count(DISTINCT id) AS cases
FROM messages
LEFT JOIN voc_master ON id = case_id
GROUP BY ALL
