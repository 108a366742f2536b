SELECT id, name, status, is_run FROM job_records
