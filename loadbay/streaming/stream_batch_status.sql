SELECT batch_id, sum(file_runs)::BIGINT AS runs, count(*) AS files,
    count(*) FILTER (NOT is_clean) AS pending_files, coalesce(sum(inserted), 0)::BIGINT AS inserted,
    if(pending_files = 0, 'complete', 'pending') AS state
FROM (
    SELECT *, count(*) OVER (PARTITION BY batch_id, site_id, file_name) AS file_runs
        FROM reported_runs
    QUALIFY row_number() OVER (PARTITION BY batch_id, site_id, file_name ORDER BY started_at DESC,
        run_id DESC) = 1
)
GROUP BY batch_id
