SELECT file_id, table_name, width AS expected, records,
    count(*) FILTER (field_count <> width) AS bad_records,
    min(record_no) FILTER (field_count <> width) AS first_bad_record,
    arg_min(field_count, record_no) FILTER (field_count <> width) AS first_bad_fields,
    bad_records = 0 AS passed
FROM extracts JOIN listed USING (table_name) JOIN numbered USING (file_id)
GROUP BY file_id, table_name, width, records
