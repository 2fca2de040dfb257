SELECT history_path, job_name || '_' || job_id || '_allTasks.log' AS log_name,
    count(log_url) AS urls, count(log_url) FILTER (http_status = 200 AND html IS NOT NULL) AS reused,
    urls - reused AS requested, 0::BIGINT AS answered,
    count(log_url) FILTER (html IS NULL) AS lacking
FROM job_history
    LEFT JOIN (
        SELECT DISTINCT history_path, log_url FROM job_attempts WHERE starts_with(log_url, 'http')
    ) USING (history_path)
    LEFT JOIN last_pages ON url = log_url
WHERE NOT ends_with(history_path, 'xml')
GROUP BY history_path, log_name
