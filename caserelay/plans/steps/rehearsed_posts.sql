WITH answers AS (
    SELECT id,
        CASE WHEN right(voc_no, 1) IN ('0', '5') THEN 500
             WHEN right(voc_no, 1) IN ('1', '6') THEN 204
             WHEN right(voc_no, 1) IN ('2', '7') THEN NULL
             ELSE 200 END AS http_status,
        CASE WHEN http_status BETWEEN 200 AND 299 THEN 'COMPLETE' ELSE 'ERROR' END AS result
    FROM voc_master
)
SELECT id, http_status, http_status IS NULL AS no_reply FROM answers
