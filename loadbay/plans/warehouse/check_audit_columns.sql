SELECT table_name, lower(hex(etl_unique_key)) AS row_key, list_filter([
    if(octet_length(etl_unique_key) = 16, NULL, 'bad_key'),
    if(etl_prcs_cd IN ('N', 'Y'), NULL, 'bad_process_code'),
    if(etl_insrt_user_id = 'OLH', NULL, 'bad_user'),
    if(etl_src_sys_cd = 'TAPESTRY', NULL, 'bad_source'),
    if(regexp_full_match(etl_batch_id, '\d{14}'), NULL, 'bad_batch'),
    if(etl_insrt_dttm IS NULL OR fork_extract_dttm IS NULL OR fork_data_date IS NULL,
        'missing_time', NULL),
    if(etl_insrt_dttm < fork_extract_dttm OR fork_extract_dttm < fork_data_date, 'time_order', NULL)
], lambda fault: fault IS NOT NULL) AS faults
FROM staged_rows
WHERE len(faults) > 0
