WITH first_mapping AS (
    SELECT DISTINCT ON (request_type_id, topic_id, issue_id, sub_issue_id)
        request_type_id AS request_type, topic_id AS topic, issue_id AS issue,
        sub_issue_id AS sub_issue, id AS mapping_id, cc_code, updated_at AS mapped_at,
        concat_ws(' > ', request_type_name, topic_name, issue_name, sub_issue_name) AS path
    FROM voc_mapping
    ORDER BY request_type_id, topic_id, issue_id, sub_issue_id, id
),
flagged AS (
    SELECT id, voc_no, run_date,
        EXISTS (
            SELECT 1 FROM voc_tracking t WHERE t.voc_master_id = c.id AND t.created_at > c.run_date
        ) AS newer_note,
        coalesce(mapped_at > run_date, false) AS newer_mapping
    FROM voc_master c
    LEFT JOIN first_mapping USING (request_type, topic, issue, sub_issue)
    WHERE voc_no LIKE 'C%' AND run_date >= updated_at
      AND coalesce(run_status, '') NOT IN ('ERROR', 'IN_PROGRESS')
)
SELECT * FROM flagged WHERE newer_note OR newer_mapping
