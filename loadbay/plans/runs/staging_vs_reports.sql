SELECT batch_id, staging_table, data_date, count(is_readable) AS runs,
    count(*) FILTER (NOT is_readable) AS unreadable_reports,
    coalesce(sum(inserted), 0)::BIGINT AS reported,
    count(*) - runs AS staged,
    CASE WHEN staged = reported THEN 'match' WHEN staged > reported THEN 'surplus'
        ELSE 'shortfall' END
        AS verdict
FROM (
    SELECT batch_id, 'NWTAP_' || table_name AS staging_table, data_date::DATE AS data_date,
        is_readable, inserted
    FROM dated_runs
    UNION ALL
    SELECT etl_batch_id, table_name, fork_data_date::DATE, NULL, NULL
    FROM staged_rows WHERE starts_with(table_name, 'NWTAP_') AND etl_batch_id IS NOT NULL
)
WHERE data_date >= DATE '2024-02-24'
GROUP BY batch_id, staging_table, data_date
