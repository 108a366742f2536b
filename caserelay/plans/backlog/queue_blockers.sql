WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
),
finished AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
),
trailing_failures AS (
    SELECT * FROM finished
    QUALIFY NOT bool_or(ok) OVER (
        PARTITION BY voc_master_id ORDER BY started_at DESC, attempt_id DESC
    )
)
SELECT id, voc_no, count(*) AS streak, min(started_at) AS failing_since,
    last(http_status ORDER BY started_at, attempt_id) AS last_http_status, cases_behind
FROM (SELECT *, row_number() OVER (ORDER BY updated_at DESC, id DESC) - 1 AS cases_behind FROM due)
JOIN trailing_failures ON voc_master_id = id
GROUP BY ALL
HAVING count(*) >= 2
