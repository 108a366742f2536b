SELECT c.id, c.voc_no FROM voc_master c LEFT JOIN voc_detail d ON d.voc_master_id = c.id
