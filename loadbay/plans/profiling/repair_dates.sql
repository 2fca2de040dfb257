SELECT file_id, line_pos, field_name, fields[list_position(field_names, field_name)] AS raw_value,
    coalesce(canonical, raw_value) AS repaired_value, canonical IS NOT NULL AS is_readable
FROM (
    SELECT *, unnest(list_intersect(date_fields, field_names)) AS field_name
    FROM extracts JOIN loadable USING (table_name) JOIN numbered USING (file_id)
    WHERE field_count = width
) LEFT JOIN readable ON value = fields[list_position(field_names, field_name)]
