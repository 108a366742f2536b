SELECT DISTINCT change_id, id, voc_no,
    CASE WHEN list_contains(omitted, 'created_at') THEN received_at
        ELSE created_at END AS created_at,
    CASE WHEN list_contains(omitted, 'updated_at') THEN received_at
        ELSE updated_at END AS updated_at,
    CASE WHEN list_contains(omitted, 'is_deleted') THEN false ELSE is_deleted END AS is_deleted,
    len(list_intersect(coalesce(omitted, []), ['created_at', 'updated_at', 'is_deleted']))::INTEGER
        AS defaults_applied
FROM case_changes
WHERE op = 'INSERT'
