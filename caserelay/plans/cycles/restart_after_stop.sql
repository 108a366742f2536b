WITH interrupted AS (
    SELECT id FROM voc_master
    JOIN (
        SELECT DISTINCT ON (voc_master_id) * FROM delivery_attempts
        ORDER BY voc_master_id, started_at DESC, attempt_id DESC
    ) ON voc_master_id = id
    WHERE run_status = 'IN_PROGRESS' AND finished_at IS NULL
),
afterwards AS (
    SELECT c.id, voc_no, updated_at, i.id IS NOT NULL AS released,
        CASE WHEN NOT released THEN run_date END AS run_date,
        CASE WHEN NOT released THEN run_status END AS run_status
    FROM voc_master c
    LEFT JOIN interrupted i ON i.id = c.id
)
SELECT id, released, run_date, run_status,
    voc_no LIKE 'C%' AND coalesce(
        run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'),
        false) AS requeued
FROM afterwards
WHERE released OR requeued
