SELECT table_name, entry_line_no, width, count(file_id) AS files, count(DISTINCT site_id) AS sites,
    CASE WHEN files = 0 THEN 'no_files' WHEN width IS NULL THEN 'unknown_table'
        ELSE 'ok' END AS status
FROM listed FULL JOIN extracts USING (table_name)
GROUP BY table_name, entry_line_no, width
