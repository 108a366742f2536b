SELECT c.id, c.voc_no, c.deleted_at,
    c.voc_no LIKE 'C%' AND coalesce(
        c.run_date IS NULL OR c.run_date < c.updated_at
            OR c.run_status IN ('ERROR', 'IN_PROGRESS'),
        false) AS still_due,
    count(DISTINCT a.attempt_id) AS deliveries,
    max(a.started_at) AS last_started_at
FROM voc_master c
JOIN delivery_attempts a ON a.voc_master_id = c.id AND a.started_at > c.deleted_at
WHERE c.is_deleted AND a.finished_at IS NOT NULL AND a.http_status BETWEEN 200 AND 299
GROUP BY ALL
