SELECT entry_id, batch_id,
    CASE WHEN said.file = '' THEN 'other' WHEN starts_with(line, 'Table') THEN 'ok'
        ELSE 'problem' END
        AS verdict,
    coalesce(nullif(said.good || said.bad, ''),
        regexp_replace(nullif(said.file, ''), '(?s)^(.*)(_[0-9]{6,8}){3}.*$', '\1')) AS table_name,
    nullif(said.file, '') AS file_name, try_cast(said.records AS BIGINT) AS rec_count,
    try_cast(said.processed AS BIGINT) AS processed, try_cast(said.inserted AS BIGINT) AS inserted
FROM (
    SELECT *, regexp_extract(line,
        '^(?:Table ([^ ]*) successfully loaded|Problem loading table ([^ ]*)) from ([^ ]+)\. '
            || 'Recs in file: (\d{1,18})\. Processed: (\d{1,18})\. Inserted: (\d{1,18})$',
        ['good', 'bad', 'file', 'records', 'processed', 'inserted']) AS said
    FROM status_lines
)
