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
)
SELECT id, count(*) AS messages, (c.run_status IS NOT DISTINCT FROM 'IN_PROGRESS')::BIGINT AS sends,
    CASE WHEN c.run_status = 'IN_PROGRESS' THEN http_status END AS http_status,
    CASE WHEN c.run_status = 'IN_PROGRESS' THEN result ELSE c.run_status END AS run_status
FROM voc_master c
JOIN answers USING (id)
JOIN messages ON case_id = id
GROUP BY ALL
