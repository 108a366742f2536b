WITH tried AS (
    SELECT id, code,
        (SELECT count(*) FROM voc_type_change_request WHERE new_sub_issue_id = k.id) AS blockers
    FROM voc_categories k
    WHERE kind = 'sub_issue' AND NOT is_active
)
SELECT id, code, CASE WHEN blockers > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
    blockers AS blocking_requests,
    (
        SELECT count(*) FROM voc_type_change_request
        WHERE current_sub_issue_id = tried.id AND blockers = 0
    ) AS nulled_requests,
    (SELECT count(*) FROM voc_master WHERE sub_issue = tried.id AND blockers = 0) AS dangling_cases
FROM tried
