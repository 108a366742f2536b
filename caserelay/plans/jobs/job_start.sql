WITH requests AS (
    SELECT request_id, verb, via, job_ref,
        CASE WHEN regexp_full_match(job_ref, ' *[0-9]{1,18} *') THEN job_ref::BIGINT END AS job_id
    FROM job_requests
),
job_messages AS (
    SELECT id, '{"jobId":' || id || ',"name":' || CASE WHEN name IS NULL THEN 'null' ELSE
        '"' || array_to_string([
            CASE WHEN ord(ch) BETWEEN 0 AND 31 THEN lower(to_json(ch)::VARCHAR)[2:-2]
                 WHEN ch IN ('"', '\') THEN '\' || ch
                 ELSE ch END
            FOR ch IN string_split(name, '')], '') || '"' END || '}' AS payload
    FROM job_records
)
SELECT request_id, job_id,
    CASE WHEN id IS NULL THEN 'Job not found'
         WHEN status = 'IN_PROGRESS' THEN 'Job started'
         ELSE 'Job already started or completed' END AS outcome,
    CASE WHEN status = 'IN_PROGRESS' THEN payload END AS payload
FROM requests
LEFT JOIN job_records ON id = job_id
LEFT JOIN job_messages USING (id)
WHERE verb = 'start' AND via = 'service'
