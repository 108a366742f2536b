WITH last_finished AS (
    SELECT DISTINCT ON (voc_master_id) *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
    ORDER BY voc_master_id, finished_at DESC, attempt_id DESC
)
SELECT voc_master_id, attempt_id,
    CASE WHEN c.id IS NULL THEN 'unknown_case'
         WHEN c.run_date IS NULL OR c.run_date < finished_at THEN 'applied'
         ELSE 'unchanged' END AS outcome,
    CASE WHEN outcome <> 'applied' THEN c.run_status
         WHEN ok THEN 'COMPLETE'
         ELSE 'ERROR' END AS run_status,
    CASE WHEN outcome = 'applied' THEN finished_at ELSE c.run_date END AS run_date
FROM last_finished
LEFT JOIN voc_master c ON c.id = voc_master_id
