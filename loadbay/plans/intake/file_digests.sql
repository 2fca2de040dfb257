SELECT file_id, file_path, size_bytes, content_md5
FROM landing_files JOIN contents USING (file_id)
WHERE is_regular
