SELECT file_id, data_date, line_md5, line, baseline_file_id
FROM (
    SELECT *, lag(file_id) OVER (PARTITION BY site_id, table_name ORDER BY data_date)
        AS baseline_file_id
    FROM daily WHERE file_id NOT IN (SELECT file_id FROM bare GROUP BY file_id,
        line HAVING count(*) > 1)
) f JOIN bare b USING (file_id)
WHERE NOT EXISTS (FROM bare p WHERE p.file_id = baseline_file_id AND p.line_md5 = b.line_md5)
    AND (baseline_file_id IS NOT NULL OR NOT EXISTS (FROM old_sets o
        WHERE o.site_id = f.site_id AND o.table_name = f.table_name AND o.line_md5 = b.line_md5))
