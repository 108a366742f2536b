WITH messages AS (
    SELECT id, TIMESTAMP '2024-02-01'
        + to_days((7 * (row_number() OVER (ORDER BY updated_at, id) - 1) // count(*) OVER () + 1)::INT)
        AS read_at
    FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
),
versions AS (
    SELECT id, voc_no, status, updated_at, 'STORED' AS op, NULL AS change_id, NULL AS received_at
    FROM voc_master
    UNION ALL
    SELECT id, voc_no, status, updated_at, op, change_id, received_at
    FROM case_changes
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL AND updated_at IS NOT NULL
      AND length(voc_no) <= 15 AND length(status) <= 50
),
as_read AS (
    SELECT DISTINCT ON (id) *, op <> 'DELETE' AS sent FROM messages JOIN versions USING (id)
    WHERE op = 'STORED' OR received_at <= read_at
    ORDER BY id, updated_at DESC, op = 'STORED' DESC, change_id DESC
),
at_last AS (
    SELECT DISTINCT ON (id) * FROM versions
    ORDER BY id, updated_at DESC, op = 'STORED' DESC, change_id DESC
)
SELECT id, read_at, sent, if(sent, r.voc_no, NULL) AS voc_no, if(sent, r.status, NULL) AS status,
    if(sent, r.updated_at, NULL) AS updated_at,
    if(sent, l.op <> 'DELETE' AND l.voc_no LIKE 'C%' AND read_at < l.updated_at, NULL) AS due_again
FROM as_read r JOIN at_last l USING (id)
