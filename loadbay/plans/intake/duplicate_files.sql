SELECT file_id, content_md5, if(registry_lines > 0, 'registered', 'twin') AS reason,
    if(registry_lines > 0, registered_path, first(file_path) OVER copies) AS original_path
FROM extracts JOIN contents USING (file_id) LEFT JOIN registered USING (content_md5)
WINDOW copies AS (PARTITION BY content_md5 ORDER BY file_path, file_id)
QUALIFY registry_lines > 0 OR row_number() OVER copies > 1
