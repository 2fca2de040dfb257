SELECT site_id, table_name, reason, column_name, count(*) AS refused_lines,
    count(DISTINCT file_id) AS files, min(data_date) AS first_data_date,
    max(data_date) AS last_data_date, min(bad_value) AS example_value
FROM judged
WHERE reason IS NOT NULL
GROUP BY site_id, table_name, reason, column_name
