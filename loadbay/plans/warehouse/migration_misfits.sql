WITH copied AS (
    SELECT old_table, r.row_key, p.column_name, data_type, max_length, is_nullable, cell,
        regexp_extract_all(regexp_extract(cell, '^([ \t]*\d{1,9}(?:/[ \t]*\d{1,9}){2}'
            || '(?: [ \t]*\d{1,9}(?::[ \t]*\d{1,9}){0,2})?)(?:\D|$)', 1), '\d+')::BIGINT[] AS units,
        try(make_date(units[3], 1, 1) + to_months((units[1] - 1)::INT)
            + to_days((units[2] - 1)::INT) + to_hours(coalesce(units[4], 0))
            + to_minutes(coalesce(units[5], 0)) + to_seconds(coalesce(units[6], 0))) AS moment
    FROM migration
        JOIN (SELECT table_name, lower(hex(etl_unique_key)) AS row_key FROM staged_rows) r
            ON r.table_name = old_table
        JOIN table_columns p ON p.table_name = new_table
        LEFT JOIN staged_cells c
            ON c.table_name = old_table AND c.row_key = r.row_key AND c.column_name = p.column_name
)
SELECT old_table, row_key, column_name, CASE
    WHEN coalesce(cell, '') = '' THEN if(is_nullable, NULL, 'missing_value')
    WHEN data_type = 'INTEGER' THEN if(regexp_full_match(cell, '-?\d{1,18}'), NULL, 'bad_number')
    WHEN data_type = 'DECIMAL'
        THEN if(regexp_full_match(cell, '-?\d{1,10}(\.\d\d?)?'), NULL, 'bad_number')
    WHEN data_type = 'DATE'
        THEN if(units[3] BETWEEN 1 AND 9999 AND year(moment) BETWEEN 1 AND 9999, NULL, 'bad_date')
    WHEN length(cell) > max_length THEN 'too_long' END AS reason,
    cell AS bad_value
FROM copied
WHERE reason IS NOT NULL
