SELECT old_table, column_name, o.place AS old_position, n.place AS new_position, CASE
    WHEN 'C2_' || old_table NOT IN (SELECT table_name FROM table_columns) THEN 'no_successor'
    WHEN n.place IS NULL THEN 'dropped'
    WHEN o.place IS NULL THEN 'added'
    WHEN o.data_type <> n.data_type OR o.max_length IS DISTINCT FROM n.max_length
        OR o.is_nullable <> n.is_nullable THEN 'retyped'
    WHEN o.place <> n.place THEN 'moved'
    ELSE 'same' END AS change_type,
    n.place IS NULL AS blocks_copy
FROM (FROM migration JOIN placed ON table_name = old_table) o
    FULL JOIN (FROM migration JOIN placed ON table_name = new_table) n
        USING (old_table, column_name)
