SELECT c.id, c.status, s.id AS status_id, s.cc_maping
FROM voc_master c
LEFT JOIN voc_status s ON s.status_en = c.status
