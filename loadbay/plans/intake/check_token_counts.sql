SELECT file_id, table_name, width AS expected, records,
    count(*) FILTER (tokens <> width) AS bad_records,
    min(record_no) FILTER (tokens <> width) AS first_bad_record,
    arg_min(tokens, record_no) FILTER (tokens <> width) AS first_bad_tokens,
    bad_records = 0 AS passed
FROM extracts JOIN listed USING (table_name) JOIN (
    SELECT *, len(list_filter(fields, lambda field: field <> ''))::INT AS tokens FROM numbered
) USING (file_id)
GROUP BY file_id, table_name, width, records
