SELECT file_id, first(file_id) OVER copies AS original_file_id,
    coalesce(len(lines), 0) AS bare_lines,
    content = first(content) OVER copies AS same_bytes
FROM extracts JOIN contents USING (file_id)
    LEFT JOIN (SELECT file_id, list(line ORDER BY line) AS lines FROM bare GROUP BY file_id)
        USING (file_id)
WINDOW copies AS (PARTITION BY site_id, table_name, lines ORDER BY arrived_at, file_path, file_id)
QUALIFY file_id <> original_file_id
