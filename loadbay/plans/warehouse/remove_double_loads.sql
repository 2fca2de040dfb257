SELECT table_name, row_key, etl_batch_id, first(row_key) OVER (
    PARTITION BY table_name, cells, etl_batch_id, fork_extract_dttm, fork_data_date
    ORDER BY etl_insrt_dttm NULLS LAST, row_key) AS kept_key
FROM (SELECT *, lower(hex(etl_unique_key)) AS row_key FROM staged_rows)
QUALIFY row_key <> kept_key
