SELECT table_name, field_name,
    CASE WHEN trim(raw, ' ' || chr(9)) = '' THEN 'empty' WHEN read IS NULL THEN 'unreadable'
        ELSE ['day', 'hour', 'minute', 'second'][len(units) - 2] END AS spelling,
    count(*) AS value_count,
    count(*) FILTER (units <> (regexp_extract_all(canonical, '\d+')::BIGINT[])[:len(units)])
        AS rolled_over,
    count(*) FILTER (read <> raw) AS with_rest
FROM (
    SELECT table_name, field_name, fields[list_position(field_names, field_name)] AS raw
    FROM (
        SELECT *, unnest(list_intersect(date_fields, field_names)) AS field_name
        FROM extracts JOIN loadable USING (table_name) JOIN numbered USING (file_id)
        WHERE field_count = width
    )
) LEFT JOIN readable ON value = raw
GROUP BY ALL
