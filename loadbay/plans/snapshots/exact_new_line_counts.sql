SELECT file_id, count(b.line) AS bare_lines, count(b.line) - count(o.line_md5) AS new_lines
FROM extracts LEFT JOIN bare b USING (file_id)
    LEFT JOIN old_sets o USING (site_id, table_name, line_md5)
GROUP BY file_id
