WITH due AS (
    SELECT *, row_number() OVER (ORDER BY updated_at DESC, id DESC) = 1 AS held,
        if(right(voc_no, 1) IN ('0', '2', '5', '7'), 'ERROR', 'COMPLETE') AS result,
        TIMESTAMP '2024-02-01 00:00:10' AS first_end
    FROM voc_master
    WHERE voc_no LIKE 'C%'
      AND (run_date IS NULL OR run_date < updated_at OR run_status IN ('ERROR', 'IN_PROGRESS'))
),
cases AS (SELECT *, held OR result = 'ERROR' OR first_end < updated_at AS again FROM due)
SELECT tick_no, id,
    CASE tick_no WHEN 1 THEN run_status WHEN 2 THEN if(held, NULL, result) ELSE 'IN_PROGRESS' END
        AS found_status,
    CASE tick_no WHEN 1 THEN run_date WHEN 2 THEN if(held, NULL, first_end)
        ELSE TIMESTAMP '2024-02-01 00:01:00' END AS found_date,
    tick_no = 1 OR (tick_no = 2 AND NOT held) AS sent,
    result AS run_status,
    if(again, TIMESTAMP '2024-02-01 00:02:10', first_end) AS run_date
FROM cases, (VALUES (1), (2), (3)) ticks(tick_no)
WHERE tick_no = 1 OR again
