SELECT id, '{"jobId":' || id || ',"name":' || CASE WHEN name IS NULL THEN 'null' ELSE
    '"' || array_to_string([
        CASE WHEN ord(ch) BETWEEN 0 AND 31 THEN lower(to_json(ch)::VARCHAR)[2:-2]
             WHEN ch IN ('"', '\') THEN '\' || ch
             ELSE ch END
        FOR ch IN string_split(name, '')], '') || '"' END || '}' AS payload
FROM job_records
