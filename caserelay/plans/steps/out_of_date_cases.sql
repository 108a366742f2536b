SELECT id, updated_at, run_date, run_status
FROM voc_master
WHERE run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS')
