SELECT regexp_replace(history_path, '[^/]*$', '') AS folder,
    count(*) FILTER (NOT is_job) AS settings_files,
    count(*) FILTER (is_job) AS job_files, min(history_path) FILTER (is_job) AS first_job_path,
    arg_min(job_id, history_path) FILTER (is_job) AS first_job_id,
    CASE job_files WHEN 0 THEN 'invalid' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM (SELECT *, NOT ends_with(history_path, 'xml') AS is_job FROM job_history)
GROUP BY folder
