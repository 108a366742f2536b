WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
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
),
sends AS (
    SELECT * FROM sent_values JOIN answers USING (id) WHERE id IN (SELECT id FROM due)
),
afterwards AS (
    SELECT c.id, c.voc_no, c.updated_at, s.id IS NOT NULL AS sent, http_status, cc_code, detail,
        coalesce(result, c.run_status) AS run_status,
        CASE WHEN sent THEN TIMESTAMP '2024-02-01 00:00:10' ELSE c.run_date END AS run_date
    FROM voc_master c
    LEFT JOIN sends s ON s.id = c.id
)
SELECT id, sent, http_status, cc_code, detail, run_status, run_date,
    voc_no LIKE 'C%' AND coalesce(
        run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'),
        false) AS still_due
FROM afterwards
