SELECT file_id, base_name, table_name, well_named,
    strftime(data_date::TIMESTAMP, '%m/%d/%Y %H:%M:%S') AS data_date,
    strftime(extract_time, '%m/%d/%Y %H:%M:%S') AS extract_time
FROM named
