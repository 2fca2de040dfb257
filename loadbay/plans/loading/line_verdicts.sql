SELECT file_id, line_pos, e.table_name,
    CASE WHEN j.staging_table IS NULL THEN 'bad_config' WHEN reason = 'field_count' THEN reason
        WHEN reason IS NOT NULL THEN 'misfit' END AS refusal,
    column_name, if(reason IS NULL, cells, NULL) AS cells
FROM extract_lines JOIN extracts e USING (file_id) JOIN listed USING (table_name)
    LEFT JOIN judged j USING (file_id, line_pos)
WHERE e.well_named
