WITH finished AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
    FROM delivery_attempts
    WHERE finished_at IS NOT NULL
),
numbered AS (
    SELECT *,
        1 + count(*) FILTER (ok) OVER (PARTITION BY voc_master_id ORDER BY started_at, attempt_id)
            - ok::INTEGER AS episode_no
    FROM finished
)
SELECT voc_master_id, episode_no, count(*) AS attempts, min(started_at) AS first_started_at,
    max(finished_at) AS last_finished_at, bool_or(ok) AS delivered
FROM numbered
GROUP BY ALL
