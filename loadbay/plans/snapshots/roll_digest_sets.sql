SELECT DISTINCT site_id, table_name, line_md5, file_id AS source_file_id
FROM (FROM daily QUALIFY data_date = max(data_date) OVER (PARTITION BY site_id, table_name))
    JOIN bare USING (file_id)
UNION ALL
SELECT *, NULL FROM old_sets ANTI JOIN daily USING (site_id, table_name)
