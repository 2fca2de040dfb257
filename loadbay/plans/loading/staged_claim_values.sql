SELECT * EXCLUDE (file_path, data_date, extract_time),
    'N' AS etl_prcs_cd, 'OLH' AS etl_insrt_user_id, 'TAPESTRY' AS etl_src_sys_cd,
    '20240305020000' AS etl_batch_id, extract_time AS fork_extract_dttm,
    data_date::TIMESTAMP AS fork_data_date
FROM typed_claims
