SELECT c.id, m.id AS mapping_id, m.cc_code,
    concat_ws(' > ', m.request_type_name, m.topic_name, m.issue_name, m.sub_issue_name) AS "desc"
FROM voc_master c
LEFT JOIN voc_mapping m ON m.request_type_id = c.request_type AND m.topic_id = c.topic
    AND m.issue_id = c.issue AND m.sub_issue_id = c.sub_issue
