SELECT history_path, log_url, fetch_id IS NOT NULL AS captured, fetch_id, fetched_at
FROM job_attempts LEFT JOIN log_pages ON url = log_url AND http_status = 200 AND html IS NOT NULL
    AND fetched_at BETWEEN written_at AND written_at + INTERVAL 1 HOUR
WHERE starts_with(log_url, 'http')
QUALIFY row_number() OVER (PARTITION BY history_path, log_url ORDER BY fetched_at, fetch_id) = 1
