WITH messages AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN payload ->> '$.vocMasterId' END AS raw_id,
        CASE WHEN regexp_full_match(raw_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN lower(raw_id) END AS case_id
    FROM queue_messages
),
answers AS (
    SELECT id,
        CASE WHEN right(voc_no, 1) IN ('0', '5') THEN 500
             WHEN right(voc_no, 1) IN ('1', '6') THEN 204
             WHEN right(voc_no, 1) IN ('2', '7') THEN NULL
             ELSE 200 END AS http_status,
        CASE WHEN http_status BETWEEN 200 AND 299 THEN 'COMPLETE' ELSE 'ERROR' END AS result
    FROM voc_master
),
first_mapping AS (
    SELECT DISTINCT ON (request_type_id, topic_id, issue_id, sub_issue_id)
        request_type_id AS request_type, topic_id AS topic, issue_id AS issue,
        sub_issue_id AS sub_issue, id AS mapping_id, cc_code, updated_at AS mapped_at,
        concat_ws(' > ', request_type_name, topic_name, issue_name, sub_issue_name) AS path
    FROM voc_mapping
    ORDER BY request_type_id, topic_id, issue_id, sub_issue_id, id
),
latest_note AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_tracking
    ORDER BY voc_master_id, created_at DESC, id DESC
),
sent_values AS (
    SELECT c.id, c.voc_no, coalesce(cc_code, '') AS cc_code, coalesce(path, '') AS "desc",
        c.status, coalesce(n.detail, '') AS detail
    FROM voc_master c
    LEFT JOIN first_mapping USING (request_type, topic, issue, sub_issue)
    LEFT JOIN latest_note n ON n.voc_master_id = c.id
)
-- What delivery_cycle returns, apart from run_date, which is read from the clock.
SELECT id, (SELECT min(seq) FROM messages WHERE case_id = id) AS seq,
    v.voc_no, v.status, v.cc_code, v.detail, http_status, result AS run_status
FROM voc_master c
JOIN sent_values v USING (id)
JOIN answers USING (id)
WHERE c.run_status = 'IN_PROGRESS' AND id IN (SELECT case_id FROM messages)
