SELECT content_md5, if(registry_lines > 0, registered_path, landed_path) AS file_path,
    if(registry_lines > 0, 'registry', 'landing') AS origin,
    coalesce(registry_lines, 0) AS registry_lines, coalesce(copies, 0) AS landed_files
FROM registered FULL JOIN (
    SELECT content_md5, first(file_path ORDER BY entry_line_no, file_path) AS landed_path,
        count(*) AS copies
    FROM sound JOIN contents USING (file_id) GROUP BY content_md5
) USING (content_md5)
