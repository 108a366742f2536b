SELECT column_name, key_value, count(*) AS estimated_rows
FROM (
    SELECT unnest(['voc_master_id', 'created_by']) AS column_name,
        unnest([voc_master_id, created_by]) AS key_value
    FROM voc_tracking
)
GROUP BY ALL
HAVING count(*) * 200 >= (SELECT count(*) FROM voc_tracking)
