WITH delivered AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY table_name, field_no) AS distinct_values
    FROM (
        SELECT DISTINCT site_id, table_name, generate_subscripts(fields, 1)::INT AS field_no,
            unnest(field_names) AS field_name, unnest(fields) AS value
        FROM extracts JOIN loadable USING (table_name) JOIN bare USING (file_id)
        WHERE len(fields) = width
    )
    WHERE value <> ''
)
SELECT *, found / distinct_values AS share
FROM (
    SELECT f.table_name, f.field_no, f.field_name, k.table_name AS key_table,
        ends_with(f.field_name, k.field_name) AS is_named_alike, f.distinct_values,
        count(*) AS found
    FROM delivered f JOIN delivered k USING (site_id, value)
    WHERE f.field_no > 1 AND k.field_no = 1
    GROUP BY ALL
)
WHERE is_named_alike OR share >= 0.95
