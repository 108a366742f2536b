SELECT created_at::DATE AS entry_day, count(*) AS entries, count(DISTINCT voc_master_id) AS cases,
    count(*) FILTER (updated_at::DATE > created_at::DATE) AS late_entries,
    max(updated_at) AS last_written_at
FROM voc_tracking
GROUP BY ALL
