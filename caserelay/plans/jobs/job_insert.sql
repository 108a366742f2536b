SELECT request_id,
    (SELECT coalesce(max(id), 0) FROM job_records) + row_number() OVER (ORDER BY request_id) AS id,
    name, CASE WHEN via = 'service' THEN 'IN_PROGRESS' END AS status
FROM job_requests
WHERE verb = 'create'
