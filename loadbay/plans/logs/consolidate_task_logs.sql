SELECT history_path, job_name || '_' || job_id || '_allTasks.log' AS log_name,
    coalesce(block_count, 0) AS blocks, coalesce(joined, '') AS log_text
FROM job_history LEFT JOIN (
    SELECT history_path, count(*) AS block_count, string_agg(
        'Task Type = ' || coalesce(task_type, 'null') || ',  Attempt Id = '
            || coalesce(attempt_id, 'null')
            || ',  URL = ' || log_url || chr(10)
                || coalesce(body_text, 'Error retrieving task logs!') || chr(10),
        '' ORDER BY task_id NULLS FIRST, attempt_id NULLS FIRST, task_pos, attempt_pos) AS joined
    FROM job_attempts LEFT JOIN last_pages ON url = log_url
    WHERE starts_with(log_url, 'http') GROUP BY history_path
) USING (history_path)
WHERE NOT ends_with(history_path, 'xml')
