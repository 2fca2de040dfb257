-- The first valid control line of each listed table.
listed AS (
    SELECT name AS table_name, min(line_no) AS entry_line_no, arg_min(width, line_no) AS width
    FROM (
        SELECT line_no, string_split(trim(line, ' ' || chr(9)), ',') AS items, items[1] AS name,
            if(regexp_full_match(items[-1], '[0-9]{1,9}'), try_cast(items[-1] AS INT), 0) AS width
        FROM control_lines
    )
    WHERE len(items) > 1 AND name <> '' AND width > 0
    GROUP BY name
)

-- Every landed file with what its name says.
named AS MATERIALIZED (
    SELECT * EXCLUDE (n, dated, extracted),
        coalesce(year(dated) BETWEEN 1 AND 9999 AND year(extracted) BETWEEN 1 AND 9999, false)
            AS well_named,
        if(well_named, dated::DATE, NULL) AS data_date,
        if(well_named, extracted, NULL) AS extract_time
    FROM (
        SELECT *, string_split(file_path, '/')[-1] AS base_name,
            regexp_replace(base_name, '(?s)^(.*)(_[0-9]{6,8}){3}.*$', '\1') AS table_name,
            make_date(n[1], 1, 1) + to_months(n[2] - 1) + to_days(n[3] - 1) AS dated,
            make_date(n[4], 1, 1) + to_months(n[5] - 1) + to_days(n[6] - 1)
                + to_seconds(3600 * n[7] + 60 * n[8] + n[9]) AS extracted
        FROM (
            SELECT *, try_cast(string_split(regexp_replace(file_path,
                '(?s)^(?:.*_(\d{4})(\d\d)(\d\d)_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.EXT|.*)$',
                '\1 \2 \3 \4 \5 \6 \7 \8 \9'), ' ') AS INT[]) AS n
            FROM landing_files
        )
    )
)

-- Every line with its record number and its fields.
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_pos) AS record_no,
        if(line = '', [], string_split(line, chr(9))) AS fields, len(fields)::INT AS field_count
    FROM extract_lines
)

-- Lines less one closing CR, without the empty ones.
bare AS (
    SELECT file_id, line_pos, record_no, text AS line, md5(text) AS line_md5,
        string_split(text, chr(9)) AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM numbered)
    WHERE text <> ''
)

-- Regular .EXT files that have a line.
extracts AS MATERIALIZED (
    SELECT *
    FROM named JOIN (SELECT file_id, count(*) AS records FROM extract_lines GROUP BY ALL)
        USING (file_id)
    WHERE is_regular AND ends_with(file_path, '.EXT')
)

-- The content of every file.
contents AS MATERIALIZED (
    SELECT file_id, coalesce(joined || if(final_newline, chr(10), ''), '') AS content,
        md5(content) AS content_md5, strlen(content) AS size_bytes
    FROM landing_files LEFT JOIN (
        SELECT file_id, string_agg(line, chr(10) ORDER BY line_pos) AS joined
        FROM extract_lines GROUP BY file_id
    ) USING (file_id)
)

-- Well named extracts of listed tables in which every line has the width.
sound AS MATERIALIZED (
    SELECT * FROM extracts e JOIN listed l USING (table_name)
    WHERE well_named
        AND NOT EXISTS (FROM numbered n WHERE n.file_id = e.file_id AND n.field_count <> l.width)
)

-- The last sound extract of each feed and data date, with the one of the day before.
daily AS MATERIALIZED (
    SELECT *, lag(file_id) OVER (PARTITION BY site_id, table_name ORDER BY data_date) AS previous_id
    FROM (
        FROM sound
        QUALIFY row_number() OVER (PARTITION BY site_id, table_name, data_date
            ORDER BY extract_time DESC, file_path DESC, file_id DESC) = 1
    )
)

-- Each file's last record for each non-empty key.
keyed AS MATERIALIZED (
    SELECT file_id, fields[1] AS record_key, arg_max(line, line_pos) AS line
    FROM bare WHERE fields[1] <> '' GROUP BY ALL
)

-- The lists of each column map. SQL has no XML parser: a map counts as well-formed if it isn't cut.
maps AS (
    SELECT table_name, well_formed,
        if(well_formed, lists[1], NULL) AS field_names,
        if(well_formed, lists[2], NULL) AS mapped_columns,
        if(well_formed, lists[3], NULL) AS date_fields
    FROM (
        SELECT file_name[5:-5] AS table_name,
            regexp_matches(xml_text, '</configuration>\s*$') AS well_formed,
            [list_filter(string_split(coalesce(regexp_extract_all(
                regexp_replace(xml_text, '(?s)<!--.*?-->', '', 'g'),
                '<name>loader\.' || property || '</name>\s*(?:<value>([^<]*)</value>)?', 1)[-1],
                ''),
                ','), lambda item: item <> '')
                FOR property IN ['fieldNames', 'columnNames', 'dateFields']] AS lists
        FROM column_maps WHERE regexp_full_match(file_name, 'map_.*\.xml')
    )
)

-- Catalog columns with their place in column order.
placed AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY column_no, column_name)::INT
        AS place
    FROM table_columns
)

-- Listed tables with their maps and the names of their staging columns.
configured AS (
    SELECT * FROM listed LEFT JOIN maps USING (table_name) LEFT JOIN (
        SELECT table_name AS staging_table, list(column_name) AS column_names
        FROM table_columns GROUP BY ALL
    ) ON staging_table = 'NWTAP_' || table_name
)

-- The tables that can be loaded.
loadable AS MATERIALIZED (
    FROM configured
    WHERE len(field_names) = width AND len(mapped_columns) > 0
        AND list_has_all(field_names, mapped_columns) AND list_has_all(column_names, mapped_columns)
)

-- Every delivered field that is a readable date, with what was read and the time that it gives.
readable AS MATERIALIZED (
    SELECT value, read, units, moment, strftime(moment, '%m/%d/%Y %H:%M:%S') AS canonical
    FROM (
        SELECT *, try(make_date(units[3], 1, 1) + to_months((units[1] - 1)::INT)
            + to_days((units[2] - 1)::INT) + to_hours(coalesce(units[4], 0))
            + to_minutes(coalesce(units[5], 0)) + to_seconds(coalesce(units[6], 0))) AS moment
        FROM (
            SELECT value, regexp_extract(value, '^([ \t]*\d{1,9}(?:/[ \t]*\d{1,9}){2}'
                    || '(?: [ \t]*\d{1,9}(?::[ \t]*\d{1,9}){0,2})?)(?:\D|$)', 1) AS read,
                regexp_extract_all(read, '\d+')::BIGINT[] AS units
            FROM (SELECT unnest(fields) AS value FROM numbered UNION SELECT unnest(fields)
                FROM bare)
        )
    )
    WHERE units[3] BETWEEN 1 AND 9999 AND year(moment) BETWEEN 1 AND 9999
)

-- For every line that has the width, each staging column's field, cell and fault.
judged_cells AS (
    SELECT file_id, line_pos, place, column_name, value,
        if(data_type = 'DATE', canonical, nullif(value, '')) AS cell,
        CASE WHEN value IS NULL THEN NULL
            WHEN value = '' THEN if(is_nullable, NULL, 'missing_value')
            WHEN data_type = 'INTEGER'
                THEN if(regexp_full_match(value, '-?\d{1,18}'), NULL, 'bad_number')
            WHEN data_type = 'DECIMAL'
                THEN if(regexp_full_match(value, '-?\d{1,10}(\.\d\d?)?'), NULL, 'bad_number')
            WHEN data_type = 'DATE' THEN if(canonical IS NULL, 'bad_date', NULL)
            WHEN length(value) > max_length THEN 'too_long' END AS fault
    FROM (
        SELECT n.file_id, line_pos, p.*, if(list_contains(mapped_columns, column_name),
            fields[list_position(field_names, column_name)], NULL) AS value
        FROM numbered n JOIN extracts USING (file_id) JOIN loadable USING (table_name)
            JOIN placed p ON p.table_name = staging_table
        WHERE field_count = width
    ) LEFT JOIN readable USING (value)
)

-- Every line of a loadable table's extracts, with its cells or the reason to refuse it.
judged AS MATERIALIZED (
    SELECT e.*, staging_table, line_pos, record_no, line, cells, cell_by_name,
        if(field_count = width, misfit.fault, 'field_count') AS reason,
        misfit.column_name AS column_name, misfit.value AS bad_value
    FROM numbered JOIN extracts e USING (file_id) JOIN loadable USING (table_name) LEFT JOIN (
        SELECT file_id, line_pos, list(cell ORDER BY place) AS cells,
            map(list(column_name ORDER BY place), list(cell ORDER BY place)) AS cell_by_name,
            arg_min({'fault': fault, 'column_name': column_name, 'value': value}, place)
                FILTER (fault IS NOT NULL) AS misfit
        FROM judged_cells GROUP BY file_id, line_pos
    ) USING (file_id, line_pos)
)

-- The number of insertable lines in each extract of a loadable table.
insertable_counts AS (
    SELECT file_id, count(*) FILTER (reason IS NULL) AS insertable FROM judged GROUP BY file_id
)

-- The insertable lines of well named CLAIM extracts, typed.
typed_claims AS (
    SELECT file_id, line_pos, file_path, data_date, extract_time,
        cell_by_name['CLAIM_ID']::BIGINT AS claim_id,
        cell_by_name['MEMBER_ID']::BIGINT AS member_id,
        cell_by_name['PROVIDER_ID']::BIGINT AS provider_id,
        cell_by_name['PRIOR_CLAIM_ID']::BIGINT AS prior_claim_id,
        strptime(cell_by_name['SERVICE_DATE'], '%m/%d/%Y %H:%M:%S') AS service_date,
        cell_by_name['STATUS_CD'] AS status_cd,
        cell_by_name['BILLED_AMT']::DECIMAL(12, 2) AS billed_amt,
        cell_by_name['REMARK'] AS remark,
        strptime(cell_by_name['UPDATE_DATE'], '%m/%d/%Y %H:%M:%S') AS update_date
    FROM judged WHERE table_name = 'CLAIM' AND well_named AND reason IS NULL
)

-- Each claim's last line in source order.
current_claims AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY claim_id) AS versions
    FROM typed_claims WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id
        ORDER BY data_date DESC, extract_time DESC, file_path DESC, line_pos DESC, file_id DESC) = 1
)

-- The digests in the registry, with the path of their first entry.
registered AS (
    SELECT lower(line[:32]) AS content_md5, count(*) AS registry_lines,
        first(nullif(ltrim(line[33:], ' '), '') ORDER BY entry_id) AS registered_path
    FROM checksum_registry WHERE regexp_matches(line, '^[0-9A-Fa-f]{32}( |$)') GROUP BY ALL
)

-- Sound extracts of loadable tables whose digest isn't in the registry.
eligible AS (
    SELECT sound.*, content_md5, insertable
    FROM sound JOIN contents USING (file_id) JOIN insertable_counts USING (file_id)
        ANTI JOIN registered USING (content_md5)
)

-- What the nightly load does with each extract.
outcomes AS (
    WITH accepted AS (
        FROM eligible QUALIFY row_number() OVER (
            PARTITION BY content_md5 ORDER BY entry_line_no, file_path, file_id) = 1
    )
    SELECT file_id, file_path, table_name, width, content_md5, records, insertable, CASE
        WHEN width IS NULL THEN 'unknown_table'
        WHEN c.content_md5 IN (SELECT content_md5 FROM registered)
            OR EXISTS (FROM accepted a WHERE a.content_md5 = c.content_md5
                AND (a.entry_line_no, a.file_path, a.file_id)
                    < (l.entry_line_no, e.file_path, e.file_id))
            THEN 'duplicate_file'
        WHEN EXISTS (FROM numbered n WHERE n.file_id = e.file_id AND field_count <> width)
            THEN 'field_count'
        WHEN NOT well_named THEN 'bad_file_name'
        WHEN insertable IS NULL THEN 'bad_config'
        WHEN insertable = records THEN 'loaded'
        ELSE 'problem' END AS outcome
    FROM extracts e JOIN contents c USING (file_id) LEFT JOIN listed l USING (table_name)
        LEFT JOIN insertable_counts USING (file_id)
)

-- Stored digest rows; line_md5 is null in a malformed one.
digest_rows AS (
    SELECT *, if(regexp_full_match(line, '[0-9A-Fa-f]{32}'), lower(line), NULL) AS line_md5
    FROM prior_digests
)

-- Each feed's old set of digests.
old_sets AS (
    SELECT DISTINCT site_id, table_name, line_md5 FROM digest_rows WHERE line_md5 IS NOT NULL
)

-- Every extract with the status of its snapshot comparison.
comparisons AS (
    SELECT e.*, CASE
        WHEN EXISTS (FROM digest_rows d
            WHERE d.site_id = e.site_id AND d.table_name = e.table_name AND line_md5 IS NULL)
            THEN 'bad_digest_set'
        WHEN file_id IN (SELECT file_id FROM bare GROUP BY file_id, line HAVING count(*) > 1)
            THEN 'repeated_line'
        ELSE 'ok' END AS status
    FROM extracts e
)

-- Load runs with the totals of their reports.
reported_runs AS (
    SELECT *, coalesce(len(tokens) = 9 AND regexp_full_match(tokens[5], '\d{1,18}')
            AND regexp_full_match(tokens[6], '\d{1,18}'), false) AS is_readable,
        if(is_readable, try_cast(tokens[5] AS BIGINT), NULL) AS processed,
        if(is_readable, try_cast(tokens[6] AS BIGINT), NULL) AS inserted,
        is_readable AND processed = rec_count AND inserted = rec_count AS is_clean
    FROM (
        SELECT *, flatten([regexp_extract_all(line, '[^ \t]+')
            FOR line IN string_split(report, chr(10))
            IF regexp_matches(line, '^Total[ \t]')]) AS tokens
        FROM load_runs
    )
)

-- The runs of well named files, with the times in the name.
dated_runs AS (
    SELECT *, make_date(n[1], 1, 1) + to_months(n[2] - 1) + to_days(n[3] - 1) AS data_date,
        make_date(n[4], 1, 1) + to_months(n[5] - 1) + to_days(n[6] - 1)
            + to_seconds(3600 * n[7] + 60 * n[8] + n[9]) AS extract_time
    FROM (
        SELECT *, try_cast(string_split(regexp_replace(file_name,
            '(?s)^(?:.*_(\d{4})(\d\d)(\d\d)_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.EXT|.*)$',
            '\1 \2 \3 \4 \5 \6 \7 \8 \9'), ' ') AS INT[]) AS n
        FROM reported_runs
    )
    WHERE year(data_date) BETWEEN 1 AND 9999 AND year(extract_time) BETWEEN 1 AND 9999
)

-- The value of every catalog column in every staged row.
staged_cells AS (
    SELECT table_name, lower(hex(etl_unique_key)) AS row_key, column_name, cells[place] AS cell
    FROM staged_rows JOIN placed USING (table_name)
)

-- What a migration does with each old table.
migration AS (
    SELECT old_table, new_table, if(bool_or(by_itself = 'failed') OVER (ORDER BY old_table
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'not_reached', by_itself) AS outcome
    FROM (
        SELECT *, CASE
            WHEN new_table NOT IN (SELECT table_name FROM table_columns) THEN 'failed'
            WHEN new_table IN (SELECT table_name FROM staged_rows) THEN 'skipped'
            WHEN EXISTS (SELECT column_name FROM table_columns WHERE table_name = old_table
                EXCEPT SELECT column_name FROM table_columns WHERE table_name = new_table)
                    THEN 'failed'
            ELSE 'migrated' END AS by_itself
        FROM (
            SELECT DISTINCT table_name AS old_table, 'C2_' || table_name AS new_table
            FROM table_columns WHERE starts_with(table_name, 'NWTAP_')
        )
    )
)

-- The attempts of all jobs.
job_attempts AS (
    SELECT history_path, job_id, written_at, task_pos, attempt_pos, task.task_id, task.task_type,
        unnest(attempt)
    FROM (
        SELECT *, unnest(task.attempts) AS attempt,
            generate_subscripts(task.attempts, 1) AS attempt_pos
        FROM (
            SELECT *, unnest(tasks) AS task, generate_subscripts(tasks, 1) AS task_pos
            FROM job_history WHERE NOT ends_with(history_path, 'xml')
        )
    )
    WHERE attempt IS NOT NULL
)

-- Every fetch with its text lines.
fetch_texts AS MATERIALIZED (
    SELECT fetch_id, url, fetched_at, http_status, html,
        [line FOR line IN regexp_split_to_array(
            replace(replace(replace(replace(replace(replace(replace(replace(untagged,
                '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', chr(160)),
                '&copy;', chr(169)), '&middot;', chr(183)), '&amp;', '&'),
            '[\n\r]') IF regexp_matches(line, '[^\x00-\x20]')] AS lines
    FROM (
        SELECT *, coalesce(array_to_string([
            CASE WHEN regexp_matches(token, '(?i)^</?(br|p|div|pre|hr|li|tr|h[1-6])[\s/>]')
                THEN chr(10)
                WHEN regexp_matches(token, '(?s)^<.') THEN '' ELSE token END
            FOR token IN regexp_extract_all(
                regexp_replace(regexp_replace(regexp_replace(html,
                    '(?is)^.*?<body([\s/][^>]*)?>', ''),
                    '(?s)<!--.*?-->', '', 'g'),
                    '(?is)<script([\s/][^>]*)?>.*?</script\s*>|<style([\s/][^>]*)?>.*?</style\s*>',
                    '', 'g'),
                '<[A-Za-z/!][^>]*>|<|[^<]+')], ''), '') AS untagged
        FROM (SELECT DISTINCT * FROM log_pages)
    )
)

-- Each URL's last fetch, with its text and its root cause.
last_pages AS MATERIALIZED (
    SELECT *,
        if(html IS NULL, 'Error retrieving task logs!',
            coalesce(array_to_string([line || chr(10) FOR line IN lines], ''), '')) AS body_text,
        [cause FOR cause IN [
            regexp_extract(line, '^(?:Caused by: )?([A-Za-z0-9_$.]*(?:Exception|Error))(?::|$)', 1)
            FOR line IN lines] IF cause <> ''][-1] AS root_cause
    FROM fetch_texts
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)

-- The text lines of every fetch; logged_at is null unless the line is an event.
log_lines AS (
    SELECT fetch_id, url, line_no, line, part.log_level, part.logger, part.message,
        if(starts_with(line, '0000'), NULL, try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S,%g'))
            AS logged_at
    FROM (
        SELECT *, regexp_extract(line,
            '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) ([^ :]+): (.*)',
            ['stamp', 'log_level', 'logger', 'message']) AS part
        FROM (
            SELECT fetch_id, url, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM fetch_texts
        )
    )
)
