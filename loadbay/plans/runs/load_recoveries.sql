SELECT site_id, file_name, count(*) AS runs, count(*) FILTER (NOT is_clean) AS failed_runs,
    min(started_at) FILTER (NOT is_clean) AS first_failed_at,
    coalesce(sum(inserted) FILTER (NOT is_clean), 0)::BIGINT AS rows_from_failed_runs,
    last(is_clean ORDER BY started_at, run_id) AS is_recovered,
    if(is_recovered, (epoch_us(max(started_at)) - epoch_us(first_failed_at)) / 1e6, NULL)
        AS seconds_to_rerun
FROM reported_runs
GROUP BY site_id, file_name
HAVING failed_runs > 0
