WITH judged AS (
    SELECT DISTINCT *,
        CASE WHEN op NOT IN ('INSERT', 'UPDATE', 'DELETE', 'REKEY') THEN 'unknown_op'
             WHEN id IS NULL OR op = 'REKEY' AND old_id IS NULL THEN 'missing_key'
             WHEN voc_no IS NULL OR status IS NULL OR updated_at IS NULL THEN 'missing_value'
             WHEN length(voc_no) > 15 OR length(status) > 50 THEN 'too_long' END AS reason
    FROM case_changes
)
SELECT change_id, op, id, received_at::DATE AS received_day,
    CASE WHEN reason IS NULL THEN 'landed' ELSE 'quarantine' END AS destination, reason
FROM judged
