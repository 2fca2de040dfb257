SELECT *,
    if(outcome = 'migrated', (SELECT count(*) FROM staged_rows WHERE table_name = old_table), 0)
        AS rows_inserted,
    if(new_table IN (SELECT table_name FROM table_columns),
        (SELECT count(*) FROM staged_rows
            WHERE table_name = if(outcome = 'migrated', old_table, new_table)),
        NULL) AS rows_after
FROM migration
