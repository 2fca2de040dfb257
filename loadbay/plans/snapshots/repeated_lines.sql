SELECT file_id, line_md5, line, count(*) AS occurrences,
    min(record_no) AS first_record, max(record_no) AS last_record
FROM extracts JOIN bare USING (file_id)
GROUP BY file_id, line_md5, line
HAVING count(*) > 1
