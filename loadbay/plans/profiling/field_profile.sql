SELECT table_name, field_no, field_name, sum(times)::BIGINT AS value_count,
    coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS empty_count,
    count(value) AS distinct_count,
    min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
    first(value ORDER BY times DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(times) FILTER (value IS NOT NULL) AS top_count
FROM (
    SELECT *, count(*) AS times FROM (
        SELECT table_name, generate_subscripts(fields, 1)::INT AS field_no,
            unnest(field_names) AS field_name,
            nullif(unnest(fields), '') AS value
        FROM extracts JOIN loadable USING (table_name) JOIN numbered USING (file_id)
        WHERE field_count = width
    ) GROUP BY ALL
)
GROUP BY table_name, field_no, field_name
