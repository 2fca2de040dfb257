SELECT history_path, job_id, task_id, task_type, attempt_id, status, host, log_url,
    floor((epoch_us(finished_at) - epoch_us(started_at)) / 1000)::BIGINT AS millis,
    coalesce(starts_with(log_url, 'http'), false) AS has_log
FROM job_attempts
