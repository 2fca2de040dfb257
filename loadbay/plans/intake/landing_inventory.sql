SELECT site_id, table_name, count(*) AS files, sum(records)::BIGINT AS records,
    sum(size_bytes)::BIGINT AS size_bytes, list(file_path ORDER BY file_path) AS file_paths,
    min(data_date) AS first_data_date, max(data_date) AS last_data_date
FROM extracts JOIN contents USING (file_id)
GROUP BY site_id, table_name
