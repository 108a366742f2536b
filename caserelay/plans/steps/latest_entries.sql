WITH latest_note AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_tracking
    ORDER BY voc_master_id, created_at DESC, id DESC
)
SELECT voc_master_id AS id, created_at, n.id AS tracking_id, detail FROM latest_note n
