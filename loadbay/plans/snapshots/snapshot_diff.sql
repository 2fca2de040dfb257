SELECT file_id, line_md5, line
FROM comparisons JOIN bare USING (file_id) ANTI JOIN old_sets USING (site_id, table_name, line_md5)
WHERE status = 'ok'
