SELECT file_id, table_name, data_date, records, count(line_pos) AS new_lines,
    new_lines - count(reason) AS inserted, count(reason) AS refused
FROM daily SEMI JOIN loadable USING (table_name) LEFT JOIN (
    SELECT file_id, min(line_pos) AS line_pos
    FROM daily f JOIN bare b USING (file_id)
    WHERE NOT EXISTS (FROM bare p WHERE p.file_id = previous_id AND p.line_md5 = b.line_md5)
        AND (previous_id IS NOT NULL OR NOT EXISTS (FROM old_sets o
            WHERE o.site_id = f.site_id AND o.table_name = f.table_name
                AND o.line_md5 = b.line_md5))
    GROUP BY file_id, line
) USING (file_id) LEFT JOIN (SELECT file_id, line_pos, reason FROM judged) USING (file_id, line_pos)
GROUP BY file_id, table_name, data_date, records
