WITH messages AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN payload ->> '$.vocMasterId' END AS raw_id,
        CASE WHEN regexp_full_match(raw_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN lower(raw_id) END AS case_id
    FROM queue_messages
)
SELECT seq, case_id FROM messages JOIN voc_master ON id = case_id WHERE run_status = 'IN_PROGRESS'
