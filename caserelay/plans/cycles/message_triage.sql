WITH messages AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN payload ->> '$.vocMasterId' END AS raw_id,
        CASE WHEN regexp_full_match(raw_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN lower(raw_id) END AS case_id
    FROM queue_messages
)
SELECT seq, case_id,
    CASE WHEN coalesce(raw_id, '') = '' THEN 'missing_id'
         WHEN case_id IS NULL THEN 'malformed_id'
         WHEN c.id IS NULL THEN 'ghost'
         WHEN c.run_status IS DISTINCT FROM 'IN_PROGRESS' THEN 'unclaimed'
         WHEN row_number() OVER (PARTITION BY case_id ORDER BY seq) > 1 THEN 'duplicate'
         ELSE 'accepted' END AS verdict
FROM messages
LEFT JOIN voc_master c ON c.id = case_id
