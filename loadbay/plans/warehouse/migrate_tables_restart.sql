SELECT new_table AS table_name, r.row_key, list(cell ORDER BY place) AS cells, etl_batch_id,
    fork_data_date
FROM migration
    JOIN (SELECT *, lower(hex(etl_unique_key)) AS row_key FROM staged_rows) r
        ON r.table_name = if(outcome = 'migrated', old_table, new_table)
    JOIN placed p ON p.table_name = new_table
    LEFT JOIN staged_cells c
        ON c.table_name = r.table_name AND c.row_key = r.row_key AND c.column_name = p.column_name
GROUP BY new_table, r.row_key, etl_batch_id, fork_data_date
