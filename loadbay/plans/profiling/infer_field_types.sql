SELECT table_name, field_no,
    CASE WHEN filled = 0 THEN 'TEXT' WHEN 100 * integers >= 95 * filled THEN 'INTEGER'
        WHEN 100 * decimals >= 95 * filled THEN 'DECIMAL' WHEN 100 * dates >= 95 * filled
            THEN 'DATE'
        ELSE 'TEXT' END AS data_type,
    filled - CASE data_type WHEN 'INTEGER' THEN integers WHEN 'DECIMAL' THEN decimals WHEN 'DATE'
        THEN dates
        ELSE filled END AS misfits,
    max_length, is_nullable
FROM (
    SELECT table_name, field_no, count(*) FILTER (value <> '') AS filled,
        count(*) FILTER (regexp_full_match(value, '-?\d{1,18}')) AS integers,
        count(*) FILTER (regexp_full_match(value, '-?\d{1,10}(\.\d\d?)?')) AS decimals,
        count(canonical) AS dates, max(length(value))::INT AS max_length,
        bool_or(value = '') AS is_nullable
    FROM (
        SELECT table_name, len(fields) AS width, unnest(fields) AS value,
            generate_subscripts(fields, 1)::INT AS field_no
        FROM extracts JOIN bare USING (file_id) WHERE well_named
    ) LEFT JOIN readable USING (value)
    GROUP BY table_name, width, field_no
    QUALIFY rank() OVER (PARTITION BY table_name ORDER BY count(*) DESC, width) = 1
)
