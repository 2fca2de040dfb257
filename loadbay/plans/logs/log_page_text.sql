SELECT url, fetch_id, http_status, len(lines) AS line_count, body_text FROM last_pages
