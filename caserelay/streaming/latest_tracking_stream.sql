SELECT DISTINCT ON (voc_master_id) voc_master_id, id AS tracking_id, status, detail, created_at,
    count(*) OVER (PARTITION BY voc_master_id) AS entries
FROM voc_tracking
ORDER BY voc_master_id, created_at DESC, id DESC
