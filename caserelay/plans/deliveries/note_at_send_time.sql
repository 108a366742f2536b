WITH notes AS (
    SELECT DISTINCT ON (voc_master_id, created_at) * FROM voc_tracking
    ORDER BY voc_master_id, created_at, id DESC
)
SELECT attempt_id, a.voc_master_id, started_at, n.id AS tracking_id, n.detail,
    n.created_at AS note_at
FROM (SELECT DISTINCT * FROM delivery_attempts) a
ASOF LEFT JOIN notes n ON a.voc_master_id = n.voc_master_id AND started_at >= n.created_at
