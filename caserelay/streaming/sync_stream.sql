WITH versions AS (
    SELECT id, voc_no, status, request_type, topic, issue, sub_issue, updated_at,
        'STORED' AS op, NULL AS change_id
    FROM voc_master
    UNION ALL
    SELECT id, voc_no, status, request_type, topic, issue, sub_issue, updated_at, op, change_id
    FROM case_changes
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL AND updated_at IS NOT NULL
      AND length(voc_no) <= 15 AND length(status) <= 50
),
winners AS (
    SELECT DISTINCT ON (id) * FROM versions
    ORDER BY id, updated_at DESC, op = 'STORED' DESC, change_id DESC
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
)
SELECT c.id, c.voc_no, c.status, c.updated_at, coalesce(cc_code, '') AS cc_code,
    coalesce(n.detail, '') AS detail, 'COMPLETE' AS run_status
FROM winners c
LEFT JOIN first_mapping USING (request_type, topic, issue, sub_issue)
LEFT JOIN latest_note n ON n.voc_master_id = c.id
LEFT JOIN voc_master s ON s.id = c.id
WHERE op <> 'DELETE' AND c.voc_no LIKE 'C%'
  AND (s.run_date IS NULL OR s.run_date < c.updated_at OR s.run_status IN ('ERROR', 'IN_PROGRESS'))
