SELECT file_id, site_id, file_path, arrived_at, table_name,
    file_id IN (SELECT file_id FROM sound) AS is_sound,
    coalesce((SELECT list(DISTINCT line) FROM bare b WHERE b.file_id = e.file_id), []) AS lines
FROM extracts e
