SELECT table_name, field_no::INT AS field_no, field_name, count(*) AS pairs,
    count(*) FILTER (old <> new) AS changed,
    count(*) FILTER (old <> new AND list_contains(date_fields, field_name)
        AND list_position(field_names, field_name) = field_no AND a.moment = b.moment) AS respelled
FROM (
    SELECT table_name, field_names, date_fields, unnest(field_names) AS field_name,
        generate_subscripts(field_names, 1) AS field_no,
        unnest(string_split(o.line, chr(9))) AS old, unnest(string_split(n.line, chr(9))) AS new
    FROM daily d JOIN loadable USING (table_name) JOIN keyed n ON n.file_id = d.file_id
        JOIN keyed o ON o.file_id = previous_id AND o.record_key = n.record_key
    WHERE table_name IN ('MEMBER', 'COVERAGE', 'PROVIDER')
) LEFT JOIN readable a ON a.value = old LEFT JOIN readable b ON b.value = new
GROUP BY ALL
