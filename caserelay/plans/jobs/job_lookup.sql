WITH requests AS (
    SELECT request_id, verb, via, job_ref,
        CASE WHEN regexp_full_match(job_ref, ' *[0-9]{1,18} *') THEN job_ref::BIGINT END AS job_id
    FROM job_requests
)
SELECT request_id, job_id, id IS NOT NULL AS job_found, name, status, is_run
FROM requests
LEFT JOIN job_records ON id = job_id
WHERE verb = 'get'
