WITH unsynced AS (
    SELECT id, voc_no, regexp_replace(voc_no, '^[\p{Z}\p{Cc}\p{Cf}]+', '') AS visible
    FROM voc_master
    WHERE voc_no NOT LIKE 'C%'
), judged AS (
    SELECT id, voc_no,
        CASE WHEN unicode(visible) IN (1057, 1089, 1017, 1010, 65315, 65347) THEN 'look_alike'
             WHEN visible LIKE 'c%' THEN 'lower_case'
             WHEN visible LIKE 'C%' THEN 'padded' END AS flaw,
        'C' || substr(visible, 2) AS meant_voc_no
    FROM unsynced
)
SELECT *, meant_voc_no IN (SELECT voc_no FROM voc_master) AS is_taken
FROM judged
WHERE flaw IS NOT NULL
