SELECT started_at::DATE AS attempt_day, count(*) AS attempts,
    count(DISTINCT voc_master_id) AS cases,
    count(*) FILTER (finished_at IS NULL) AS interrupted,
    count(finished_at) FILTER (http_status IS NULL) AS no_reply,
    count(finished_at) FILTER (http_status BETWEEN 200 AND 299) AS succeeded,
    attempts - interrupted - no_reply - succeeded AS http_failed,
    succeeded / nullif(attempts - interrupted, 0) AS success_rate,
    avg(reply_ms) AS mean_reply_ms
FROM (SELECT DISTINCT * FROM delivery_attempts)
GROUP BY attempt_day
