SELECT time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start, log_level,
    count(DISTINCT (url, line)) AS event_count, count(DISTINCT url) AS url_count
FROM log_lines
WHERE logged_at IS NOT NULL
GROUP BY ALL
