SELECT file_id, table_name, data_date, record_key,
    CASE WHEN old_line IS NULL THEN 'insert' WHEN new_line IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    old_line, new_line
FROM (SELECT d.file_id, record_key, line AS old_line FROM daily d
    JOIN keyed k ON k.file_id = previous_id)
    FULL JOIN (SELECT file_id, record_key, line AS new_line FROM keyed) USING (file_id, record_key)
    JOIN daily USING (file_id)
WHERE table_name IN ('MEMBER', 'COVERAGE', 'PROVIDER') AND previous_id IS NOT NULL
    AND old_line IS DISTINCT FROM new_line
