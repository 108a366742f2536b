WITH updates AS (
    SELECT DISTINCT ON (id) * FROM case_changes
    WHERE op = 'UPDATE' AND id IS NOT NULL AND updated_at IS NOT NULL
      AND length(voc_no) <= 15 AND length(status) <= 50
    ORDER BY id, updated_at DESC, change_id DESC
)
SELECT id, status, topic, id NOT IN (SELECT id FROM voc_master) AS rejected FROM updates
UNION ALL
SELECT id, status, topic, false FROM voc_master ANTI JOIN updates USING (id)
