SELECT table_name, field_no, field_value, count(*) AS times
FROM (
    SELECT table_name, generate_subscripts(fields, 1)::INT AS field_no,
        unnest(fields) AS field_value
    FROM extracts JOIN listed USING (table_name) JOIN numbered USING (file_id)
    WHERE field_count = width
)
GROUP BY ALL
