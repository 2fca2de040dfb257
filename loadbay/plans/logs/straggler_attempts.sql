SELECT history_path, attempt_id, host, micros / 1e6 AS seconds,
    median(micros) OVER job / 1e6 AS median_seconds
FROM (SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS micros FROM job_attempts)
WHERE task_type = 'MAP' AND status = 'SUCCESS' AND micros >= 0
WINDOW job AS (PARTITION BY history_path)
QUALIFY count(*) OVER job >= 3 AND micros > 2 * median(micros) OVER job
