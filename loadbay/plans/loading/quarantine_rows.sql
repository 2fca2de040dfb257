SELECT file_id, line_pos, record_no, reason, column_name, bad_value, line
FROM judged
WHERE reason IS NOT NULL
