SELECT file_id, status, coalesce(different, 0) AS distinct_lines, coalesce(known, 0) AS known_lines,
    distinct_lines - known_lines AS new_lines, coalesce(set_size, 0) - known_lines AS gone_digests
FROM comparisons
LEFT JOIN (
    SELECT file_id, count(DISTINCT b.line) AS different, count(DISTINCT o.line_md5) AS known
    FROM extracts JOIN bare b USING (file_id)
        LEFT JOIN old_sets o USING (site_id, table_name, line_md5)
    GROUP BY file_id
) USING (file_id)
LEFT JOIN (SELECT site_id, table_name, count(*) AS set_size FROM old_sets GROUP BY ALL)
    USING (site_id, table_name)
