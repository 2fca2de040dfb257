SELECT table_name, count(*) AS rows_before,
    count(*) FILTER (expired AND etl_prcs_cd = 'Y') AS rows_purged,
    count(*) FILTER (expired AND etl_prcs_cd IS DISTINCT FROM 'Y') AS rows_held,
    rows_before - rows_purged AS rows_after,
    min(etl_insrt_dttm) FILTER (NOT expired AND etl_prcs_cd = 'Y') AS oldest_processed_at
FROM (
    SELECT *, regexp_matches(table_name, '^(C2_)?NWTAP_')
        AND etl_insrt_dttm < TIMESTAMP '2024-03-03 05:00:00' - INTERVAL 7 DAY AS expired
    FROM staged_rows
)
GROUP BY table_name
