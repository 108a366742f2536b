WITH latest_note AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_tracking
    ORDER BY voc_master_id, created_at DESC, id DESC
)
SELECT c.id, c.voc_no, n.created_at, n.id AS tracking_id, n.detail
FROM voc_master c
LEFT JOIN latest_note n ON n.voc_master_id = c.id
