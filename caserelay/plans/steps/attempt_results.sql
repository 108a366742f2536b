WITH finished AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
)
SELECT attempt_id, http_status, CASE WHEN ok THEN 'COMPLETE' ELSE 'ERROR' END AS run_status
FROM finished
