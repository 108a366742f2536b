WITH first_mapping AS (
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
elements AS (
    SELECT id,
        unnest(['VocNo', 'CcCode', 'Description', 'Status', 'TrackingDetail']) AS element_name,
        unnest([voc_no, cc_code, "desc", status, detail]) AS content
    FROM sent_values
    WHERE voc_no LIKE 'C%'
)
SELECT id, element_name, regexp_matches(content, '&|<|\]\]>') AS has_markup,
    regexp_matches(content, '[^\t\n\r\x20-\x{10FFFF}]') AS has_control
FROM elements
WHERE has_markup OR has_control
