SELECT file_id, line_pos, staging_table, cells,
    strftime(extract_time, '%m/%d/%Y %H:%M:%S') AS fork_extract_dttm,
    strftime(data_date::TIMESTAMP, '%m/%d/%Y %H:%M:%S') AS fork_data_date
FROM judged
WHERE well_named AND reason IS NULL
