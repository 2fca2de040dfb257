SELECT file_id, records, count(*) FILTER (field_count <> width) AS bad_records,
    min(field_count) AS min_fields, max(field_count) AS max_fields,
    min(line_pos) FILTER (field_count <> width) AS first_bad_pos
FROM extracts JOIN listed USING (table_name) JOIN numbered USING (file_id)
GROUP BY file_id, records
