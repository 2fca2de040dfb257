SELECT file_id, record_key, occurrences, versions, last_line,
    [no::INT FOR no IN range(1, width + 1) IF list_unique([record[no] FOR record IN variants]) > 1]
        AS differing_fields
FROM (
    SELECT file_id, width, fields[1] AS record_key, count(*) AS occurrences,
        count(DISTINCT line) AS versions, arg_max(line, line_pos) AS last_line,
        list(fields) AS variants
    FROM sound JOIN bare USING (file_id) WHERE fields[1] <> '' GROUP BY ALL
)
WHERE versions > 1
