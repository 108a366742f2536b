WITH RECURSIVE resolved AS (
    SELECT id, CASE WHEN main_voc_master_id IS NULL THEN 'root' ELSE 'dangling' END AS ending,
        id AS root_id, 0 AS hops
    FROM voc_master
    WHERE main_voc_master_id IS NULL OR main_voc_master_id NOT IN (SELECT id FROM voc_master)
    UNION ALL
    SELECT c.id, r.ending, r.root_id, r.hops + 1
    FROM voc_master c
    JOIN resolved r ON r.id = c.main_voc_master_id
)
SELECT id, coalesce(ending, 'loop') AS ending, root_id, hops
FROM voc_master
LEFT JOIN resolved USING (id)
