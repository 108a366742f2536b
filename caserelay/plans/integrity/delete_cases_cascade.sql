SELECT asked.id, c.id IS NOT NULL AS existed,
    (SELECT count(*) FROM voc_type_change_request WHERE voc_master_id = c.id) AS requests_removed,
    (SELECT count(*) FROM voc_detail WHERE voc_master_id = c.id) AS details_orphaned,
    (SELECT count(*) FROM voc_tracking WHERE voc_master_id = c.id) AS tracking_orphaned
FROM (SELECT DISTINCT id FROM case_changes WHERE op = 'DELETE' AND id IS NOT NULL) asked
LEFT JOIN voc_master c ON c.id = asked.id
