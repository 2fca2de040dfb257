SELECT file_id, table_name, data_date, usual_fields, usual_lines / records AS usual_share,
    lag(file_id) OVER feed AS previous_file_id, lag(usual_fields) OVER feed AS previous_fields,
    width
FROM extracts LEFT JOIN listed USING (table_name) JOIN (
    SELECT file_id, field_count AS usual_fields, count(*) AS usual_lines
    FROM numbered GROUP BY file_id, field_count
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, field_count) = 1
) USING (file_id)
WHERE well_named
WINDOW feed AS (PARTITION BY site_id, table_name ORDER BY data_date, extract_time, file_path,
    file_id)
QUALIFY usual_fields <> previous_fields
