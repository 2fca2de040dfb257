SELECT batch_id, count(*) FILTER (is_entry) AS entries, count(*) FILTER (is_problem) AS problems,
    count(*) FILTER (NOT is_entry) AS unreadable_reports, entries > 0 AND problems = 0 AS closed
FROM (
    SELECT batch_id, true AS is_entry, starts_with(line, 'Problem') AS is_problem FROM status_lines
    UNION ALL
    SELECT batch_id, is_readable, is_readable AND NOT is_clean FROM reported_runs
)
GROUP BY batch_id
