SELECT file_id, table_name, if(arrived_at < TIMESTAMP '2024-03-01', 1, 2) AS run_no,
    '20240301000000' AS batch_id, insertable AS staged, insertable AS distinct_keys
FROM eligible
QUALIFY row_number() OVER (PARTITION BY content_md5 ORDER BY run_no, entry_line_no, file_path,
    file_id) = 1
