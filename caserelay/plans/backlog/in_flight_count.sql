SELECT *, in_flight = 0 AS is_idle
FROM (
    SELECT 'voc_master' AS table_name, count(*) AS total_rows,
        count(*) FILTER (run_status = 'IN_PROGRESS') AS in_flight
    FROM voc_master
    UNION ALL
    SELECT 'job_records', count(*), count(*) FILTER (status = 'RUNNING') FROM job_records
)
