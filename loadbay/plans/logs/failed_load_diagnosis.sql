SELECT run_id, table_name, file_name, if(is_readable, 'problem', 'unreadable') AS verdict,
    count(status) OVER (PARTITION BY run_id) AS failed_attempts, attempt_id, host, root_cause
FROM reported_runs r LEFT JOIN job_attempts a ON a.job_id = r.job_id AND status = 'FAILED'
    LEFT JOIN last_pages ON url = log_url
WHERE NOT is_clean
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY a.finished_at DESC NULLS LAST,
    attempt_id DESC NULLS LAST, log_url DESC NULLS LAST, host DESC NULLS LAST) = 1
