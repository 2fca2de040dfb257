SELECT table_name, file_id, file_path, outcome AS reason, CASE outcome
    WHEN 'duplicate_file' THEN 'MD5 ' || content_md5
    WHEN 'field_count' THEN (
        SELECT format('record {} has {} fields, not {}', record_no, field_count, width)
        FROM numbered n WHERE n.file_id = o.file_id AND field_count <> width
        ORDER BY record_no LIMIT 1
    ) END AS detail
FROM outcomes o
WHERE outcome NOT IN ('loaded', 'problem')
UNION ALL
SELECT table_name, NULL, NULL, 'no_files', NULL FROM listed ANTI JOIN extracts USING (table_name)
