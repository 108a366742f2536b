WITH levels AS (
    SELECT id, voc_no, unnest([1, 2, 3, 4]) AS depth,
        unnest(['request_type', 'topic', 'issue', 'sub_issue']) AS kind,
        unnest([request_type, topic, issue, sub_issue]) AS category_id,
        unnest([NULL, request_type, topic, issue]) AS above
    FROM voc_master
),
judged AS (
    SELECT l.*,
        CASE WHEN category_id IS NULL THEN 'missing'
             WHEN k.id IS NULL THEN 'unknown'
             WHEN depth > 1 AND (parent_id IS NULL OR parent_id <> above) THEN 'wrong_parent'
             WHEN NOT is_active THEN 'inactive' END AS problem
    FROM levels l
    LEFT JOIN voc_categories k ON k.id = category_id AND k.kind = l.kind
)
SELECT DISTINCT ON (id) id, voc_no, kind, category_id, problem
FROM judged
WHERE problem IS NOT NULL
ORDER BY id, depth
