WITH RECURSIVE
filled AS (
    SELECT change_id, id, voc_no, status,
        if(list_contains(omitted, 'created_at'), received_at, created_at) AS created_at,
        if(list_contains(omitted, 'updated_at'), received_at, updated_at) AS updated_at,
        if(list_contains(omitted, 'is_deleted'), false, is_deleted) AS is_deleted
    FROM (SELECT DISTINCT * FROM case_changes WHERE op = 'INSERT')
),
checked AS (
    SELECT *, CASE
        WHEN id IS NULL OR voc_no IS NULL OR status IS NULL OR created_at IS NULL
            OR updated_at IS NULL THEN 'missing_value'
        WHEN length(voc_no) > 15 OR length(status) > 50 THEN 'too_long' END AS defect
    FROM filled
),
free AS (
    SELECT change_id, id, voc_no,
        count(*) OVER (PARTITION BY id) + count(*) OVER (PARTITION BY voc_no) > 2 AS contested
    FROM checked
    WHERE defect IS NULL
      AND id NOT IN (SELECT id FROM voc_master) AND voc_no NOT IN (SELECT voc_no FROM voc_master)
),
contest AS (SELECT *, row_number() OVER (ORDER BY change_id) AS turn FROM free WHERE contested),
one_by_one(turn, ids, numbers, admitted) AS (
    SELECT 0::BIGINT, []::VARCHAR[], []::VARCHAR[], NULL::BIGINT
    UNION ALL
    SELECT turn, if(fits, ids || [id], ids), if(fits, numbers || [voc_no], numbers),
        if(fits, change_id, NULL)
    FROM (
        SELECT c.*, ids, numbers,
            NOT list_contains(ids, id) AND NOT list_contains(numbers, voc_no) AS fits
        FROM one_by_one o JOIN contest c ON c.turn = o.turn + 1
    )
),
holders AS (
    SELECT NULL::BIGINT AS since, id, voc_no FROM voc_master
    UNION ALL
    SELECT change_id, id, voc_no FROM free
    WHERE NOT contested OR change_id IN (SELECT admitted FROM one_by_one)
),
judged AS (
    SELECT *,
        (SELECT min(h.id) FROM holders h
            WHERE h.id = c.id AND coalesce(since < change_id, true)) AS by_id,
        (SELECT min(h.id) FROM holders h
            WHERE h.voc_no = c.voc_no AND coalesce(since < change_id, true)) AS by_number
    FROM checked c
)
SELECT change_id, id, voc_no,
    CASE WHEN defect IS NOT NULL THEN defect WHEN by_id IS NOT NULL THEN 'id_taken'
        WHEN by_number IS NOT NULL THEN 'number_taken' ELSE 'inserted' END AS outcome,
    if(defect IS NULL, coalesce(by_id, by_number), NULL) AS blocking_id,
    if(outcome = 'inserted', created_at, NULL) AS created_at,
    if(outcome = 'inserted', updated_at, NULL) AS updated_at,
    if(outcome = 'inserted', is_deleted, NULL) AS is_deleted
FROM judged
