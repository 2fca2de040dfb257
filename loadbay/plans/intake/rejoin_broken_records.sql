WITH RECURSIVE short AS MATERIALIZED (
    SELECT file_id, record_no, line_pos, line, width
    FROM numbered JOIN extracts USING (file_id) JOIN listed USING (table_name)
    WHERE field_count < width
), walk AS (
    SELECT file_id, record_no, width, line_pos, 1::BIGINT AS pieces, line AS joined_line
    FROM short s WHERE NOT EXISTS (FROM short b WHERE b.file_id = s.file_id
        AND b.record_no = s.record_no - 1)
    UNION ALL
    SELECT file_id, record_no, width, if(joins, first_pos, line_pos), if(joins, pieces + 1, 1),
        if(joins, longer, line)
    FROM (
        SELECT s.*, w.line_pos AS first_pos, w.pieces, w.joined_line || ' ' || s.line AS longer,
            (w.joined_line = '' OR len(string_split(w.joined_line, chr(9))) < s.width)
                AND len(string_split(longer, chr(9))) <= s.width AS joins
        FROM walk w JOIN short s ON s.file_id = w.file_id AND s.record_no = w.record_no + 1
    )
)
SELECT file_id, line_pos, pieces, joined_line,
    joined_line <> '' AND len(string_split(joined_line, chr(9))) = width AS repaired
FROM walk
QUALIFY pieces = max(pieces) OVER (PARTITION BY file_id, line_pos)
