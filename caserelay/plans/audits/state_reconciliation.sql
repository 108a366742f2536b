WITH last_finished AS (
    SELECT DISTINCT ON (voc_master_id) *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
    ORDER BY voc_master_id, finished_at DESC, attempt_id DESC
),
messages AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN payload ->> '$.vocMasterId' END AS raw_id,
        CASE WHEN regexp_full_match(raw_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN lower(raw_id) END AS case_id
    FROM queue_messages
),
judged AS (
    SELECT id,
        CASE WHEN run_status = 'COMPLETE' AND NOT ok THEN 'complete_but_failed'
             WHEN run_status = 'ERROR' AND ok THEN 'error_but_delivered'
             WHEN run_status IS DISTINCT FROM 'IN_PROGRESS' THEN NULL
             WHEN run_date IS NULL THEN 'claim_without_date'
             WHEN finished_at > run_date THEN 'outcome_unrecorded'
             WHEN NOT EXISTS (SELECT 1 FROM messages WHERE case_id = id AND enqueued_at >= run_date)
                 THEN 'claim_without_message' END AS finding,
        run_date, attempt_id
    FROM voc_master
    LEFT JOIN last_finished ON voc_master_id = id
)
SELECT * FROM judged WHERE finding IS NOT NULL
