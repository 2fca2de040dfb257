SELECT DISTINCT site_id, table_name, line_md5, line
FROM extracts JOIN bare USING (file_id) ANTI JOIN old_sets USING (site_id, table_name, line_md5)
