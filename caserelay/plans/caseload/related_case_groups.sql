WITH RECURSIVE contacts AS (
    SELECT voc_master_id AS id, unnest([
        'phone ' || CASE WHEN regexp_matches(phone, '[1-9]')
            THEN regexp_replace(phone, '[^0-9]', '', 'g') END,
        'email ' || nullif(translate(
            trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'meter ' || nullif(meter_number, '')
    ]) AS contact
    FROM voc_detail
    WHERE voc_master_id IN (SELECT id FROM voc_master)
),
links AS (
    SELECT id AS a, min(id) OVER (PARTITION BY contact) AS b FROM contacts WHERE contact IS NOT NULL
    UNION
    SELECT id, source_complaint_id FROM voc_master
    WHERE source_complaint_id IN (SELECT id FROM voc_master)
),
lowest(id, group_id) USING KEY (id) AS (
    SELECT id, id FROM voc_master
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM lowest changed
    JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = changed.id
    JOIN recurring.lowest held ON held.id = b AND changed.group_id < held.group_id
    GROUP BY b
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM lowest
