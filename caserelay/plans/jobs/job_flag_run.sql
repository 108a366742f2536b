WITH requests AS (
    SELECT request_id, verb, via, job_ref,
        CASE WHEN regexp_full_match(job_ref, ' *[0-9]{1,18} *') THEN job_ref::BIGINT END AS job_id
    FROM job_requests
)
SELECT id, status, CASE WHEN count(request_id) > 0 THEN true ELSE is_run END AS is_run,
    count(request_id) AS messages
FROM job_records
LEFT JOIN requests ON job_id = id AND verb = 'start' AND via = 'route'
GROUP BY id, status, is_run
