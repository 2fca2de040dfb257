SELECT table_name, count(*) AS rows_before,
    count(*) FILTER (affected AND etl_prcs_cd IS DISTINCT FROM 'Y') AS rows_deleted,
    count(*) FILTER (affected AND etl_prcs_cd = 'Y') AS rows_held,
    rows_before - rows_deleted AS rows_after
FROM (
    SELECT *, EXISTS (FROM dated_runs r WHERE NOT is_clean AND s.table_name = 'NWTAP_'
        || r.table_name
        AND etl_batch_id = batch_id AND fork_data_date = data_date
            AND fork_extract_dttm = extract_time
    ) AS affected
    FROM staged_rows s
)
GROUP BY table_name
