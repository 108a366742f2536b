WITH due AS (
    SELECT * FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
),
cycles AS (
    SELECT id, updated_at, unnest([1, 2, 3, 4]) AS cycle_no,
        CASE WHEN regexp_matches(voc_no, '[0-9]$') THEN right(voc_no, 1)::INTEGER % 4
            ELSE 0 END AS refusals
    FROM due
),
sends AS (
    SELECT id, cycle_no <= refusals AS failed,
        TIMESTAMP '2024-02-01 00:00:10' + to_minutes(cycle_no - 1) AS ended_at
    FROM cycles
    WHERE cycle_no <= (SELECT max(refusals) + 1 FROM cycles)
      AND (cycle_no <= refusals + 1 OR ended_at - INTERVAL 1 MINUTE < updated_at)
)
SELECT id, count(*)::INTEGER AS sends, (count(*) FILTER (failed))::INTEGER AS failures,
    'COMPLETE' AS run_status, max(ended_at) AS run_date
FROM sends
GROUP BY id
