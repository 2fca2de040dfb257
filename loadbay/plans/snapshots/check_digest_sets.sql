SELECT site_id, table_name, count(*) AS total_rows, count(*) - count(line_md5) AS malformed_rows,
    count(*) FILTER (regexp_matches(line, '(?s)\t.')) AS rows_with_value,
    count(DISTINCT line_md5) AS distinct_digests,
    count(line_md5) - distinct_digests AS repeated_rows,
    malformed_rows = 0 AS usable
FROM digest_rows
GROUP BY site_id, table_name
