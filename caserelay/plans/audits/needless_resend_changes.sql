WITH edits AS (
    SELECT DISTINCT * FROM case_changes
    WHERE op IN ('INSERT', 'UPDATE') AND id IS NOT NULL AND updated_at IS NOT NULL
),
compared AS (
    SELECT *, [voc_no, status, request_type, topic, issue, sub_issue] AS sent,
        sent IS NOT DISTINCT FROM lag(sent) OVER (PARTITION BY id ORDER BY updated_at, change_id)
            AS needless
    FROM edits
)
SELECT updated_at::DATE AS edit_day, count(*) AS edits,
    count(*) FILTER (needless) AS needless_edits,
    count(DISTINCT id) FILTER (needless) AS cases_affected,
    needless_edits / count(*) AS needless_share
FROM compared
WHERE voc_no LIKE 'C%'
GROUP BY edit_day
