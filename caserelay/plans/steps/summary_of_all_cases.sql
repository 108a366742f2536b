WITH latest_note AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_tracking
    ORDER BY voc_master_id, created_at DESC, id DESC
)
SELECT c.voc_no, m.cc_code,
    concat_ws(' > ', m.request_type_name, m.topic_name, m.issue_name, m.sub_issue_name) AS "desc",
    c.status, s.cc_maping, n.detail, n.created_at
FROM voc_master c
LEFT JOIN voc_detail d ON d.voc_master_id = c.id
LEFT JOIN voc_mapping m ON m.request_type_id = c.request_type AND m.topic_id = c.topic
    AND m.issue_id = c.issue AND m.sub_issue_id = c.sub_issue
LEFT JOIN voc_status s ON s.status_en = c.status
LEFT JOIN latest_note n ON n.voc_master_id = c.id
