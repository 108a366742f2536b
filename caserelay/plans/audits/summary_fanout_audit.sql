SELECT c.id, c.voc_no, count(DISTINCT d.id) AS detail_rows, count(DISTINCT m.id) AS mapping_rows,
    count(DISTINCT s.id) AS status_rows, count(*) AS summary_rows
FROM voc_master c
LEFT JOIN voc_detail d ON d.voc_master_id = c.id
LEFT JOIN voc_mapping m ON m.request_type_id = c.request_type AND m.topic_id = c.topic
    AND m.issue_id = c.issue AND m.sub_issue_id = c.sub_issue
LEFT JOIN voc_status s ON s.status_en = c.status
WHERE c.voc_no LIKE 'C%'
GROUP BY ALL
HAVING count(*) > 1
