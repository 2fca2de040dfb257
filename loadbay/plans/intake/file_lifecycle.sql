SELECT site_id, file_name, coalesce(copies, 0) AS landed_copies, coalesce(run_count, 0) AS runs,
    batch_id,
    CASE WHEN run_count IS NULL THEN 'input' WHEN exit_code = 0 THEN 'archive'
        ELSE 'process' END AS stage
FROM (SELECT site_id, base_name AS file_name, count(*) AS copies FROM extracts GROUP BY ALL)
FULL JOIN (
    SELECT *, count(*) OVER (PARTITION BY site_id, file_name) AS run_count FROM load_runs
    QUALIFY row_number() OVER (PARTITION BY site_id, file_name ORDER BY started_at DESC,
        run_id DESC) = 1
) USING (site_id, file_name)
