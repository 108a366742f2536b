WITH chosen AS (
    SELECT c.id, min(m.id) AS mapping_id
    FROM voc_master c
    JOIN voc_mapping m ON m.request_type_id = c.request_type AND m.topic_id = c.topic
        AND m.issue_id = c.issue AND m.sub_issue_id = c.sub_issue
    WHERE c.voc_no LIKE 'C%'
    GROUP BY c.id
), levels (mapping_id, kind, category_id, sent_name) AS (
    SELECT id, 'request_type', request_type_id, request_type_name FROM voc_mapping
    UNION ALL SELECT id, 'topic', topic_id, topic_name FROM voc_mapping
    UNION ALL SELECT id, 'issue', issue_id, issue_name FROM voc_mapping
    UNION ALL SELECT id, 'sub_issue', sub_issue_id, sub_issue_name FROM voc_mapping
)
SELECT l.mapping_id, l.kind, l.category_id, l.sent_name, k.name AS current_name, count(*) AS cases
FROM levels l
JOIN voc_categories k ON k.id = l.category_id AND k.kind = l.kind
JOIN chosen USING (mapping_id)
WHERE l.sent_name IS DISTINCT FROM k.name
GROUP BY ALL
