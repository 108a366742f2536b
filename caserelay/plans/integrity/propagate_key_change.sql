WITH asked AS (
    SELECT DISTINCT change_id, old_id, id AS new_id FROM case_changes WHERE op = 'REKEY'
),
judged AS (
    SELECT *,
        CASE WHEN old_id IS NULL OR new_id IS NULL THEN 'invalid'
             WHEN old_id NOT IN (SELECT id FROM voc_master) THEN 'unknown_case'
             WHEN new_id IN (SELECT id FROM voc_master) THEN 'key_taken'
             WHEN count(*) OVER (PARTITION BY old_id) > 1 THEN 'conflict'
             WHEN count(*) OVER (PARTITION BY new_id) > 1 THEN 'conflict'
             ELSE 'applied' END AS outcome
    FROM asked
)
SELECT *,
    (
        SELECT count(*) FROM voc_type_change_request
        WHERE voc_master_id = old_id AND outcome = 'applied'
    ) AS requests_moved,
    (
        SELECT count(*) FROM voc_tracking WHERE voc_master_id = old_id AND outcome = 'applied'
    ) AS tracking_orphaned
FROM judged
