WITH first_status AS (
    SELECT DISTINCT ON (status_en) status_en, id AS status_id, cc_maping
    FROM voc_status
    ORDER BY status_en, id
),
latest_note AS (
    SELECT DISTINCT ON (voc_master_id) * FROM voc_tracking
    ORDER BY voc_master_id, created_at DESC, id DESC
),
used AS (
    SELECT c.status, count(*) AS cases, count(*) FILTER (n.status <> c.status) AS history_differs
    FROM voc_master c
    LEFT JOIN latest_note n ON n.voc_master_id = c.id
    WHERE voc_no LIKE 'C%'
    GROUP BY ALL
)
SELECT status, cases, cc_maping,
    CASE WHEN status_id IS NULL THEN 'unlisted'
         WHEN EXISTS (
             SELECT 1 FROM voc_status s
             WHERE s.status_en = status AND s.cc_maping IS DISTINCT FROM f.cc_maping
         ) THEN 'ambiguous'
         WHEN coalesce(cc_maping, '') = '' THEN 'untranslated'
         ELSE 'ok' END AS verdict,
    history_differs
FROM used
LEFT JOIN first_status f ON f.status_en = status
