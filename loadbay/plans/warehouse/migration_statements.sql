SELECT old_table, row_number() OVER (ORDER BY old_table)::INT AS step_no, column_list,
    format('INSERT INTO C2_{0} ({1}) SELECT {1} FROM {0}', old_table, column_list) AS statement
FROM (
    SELECT table_name AS old_table, string_agg(column_name, ',' ORDER BY place) AS column_list
    FROM placed WHERE starts_with(table_name, 'NWTAP_') GROUP BY table_name
)
