WITH latest_note AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_tracking
    ORDER BY voc_master_id, created_at DESC, id DESC
),
earlier_note AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_tracking
    WHERE updated_at < TIMESTAMP '2024-01-25 00:00:00'
    ORDER BY voc_master_id, created_at DESC, id DESC
)
SELECT c.id, c.voc_no, e.id AS old_tracking_id, n.id AS tracking_id, n.detail, n.created_at
FROM voc_master c
JOIN latest_note n ON n.voc_master_id = c.id
LEFT JOIN earlier_note e ON e.voc_master_id = c.id
WHERE c.voc_no LIKE 'C%' AND e.id IS DISTINCT FROM n.id
