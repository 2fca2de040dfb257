SELECT url, event_no, min(logged_at) AS logged_at, arg_min(log_level, line_no) AS log_level,
    arg_min(logger, line_no) AS logger, arg_min(message, line_no) AS message,
    string_agg(line, chr(10) ORDER BY line_no) FILTER (l.logged_at IS NULL) AS detail
FROM (
    SELECT *, count(logged_at) OVER (PARTITION BY fetch_id ORDER BY line_no)::INT AS event_no
    FROM log_lines SEMI JOIN last_pages USING (fetch_id)
) l
WHERE event_no > 0
GROUP BY url, event_no
