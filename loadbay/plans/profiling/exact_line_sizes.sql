SELECT table_name, list(strlen(line) ORDER BY strlen(line)) AS sizes
FROM extracts JOIN extract_lines USING (file_id)
GROUP BY table_name
