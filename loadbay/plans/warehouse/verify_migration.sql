SELECT old_table, row_key,
    CASE WHEN count(n.table_name) = 0 THEN 'missing' WHEN count(o.table_name) = 0 THEN 'extra'
        ELSE 'different' END AS finding,
    coalesce(list(column_name ORDER BY column_name) FILTER (
        o.table_name IS NOT NULL AND n.table_name IS NOT NULL AND o.cell IS DISTINCT FROM n.cell),
        [])
        AS differing_columns
FROM (FROM migration JOIN staged_cells ON table_name = old_table) o
    FULL JOIN (FROM migration JOIN staged_cells ON table_name = new_table) n
        USING (old_table, row_key, column_name)
WHERE 'C2_' || old_table IN (SELECT table_name FROM staged_cells)
GROUP BY old_table, row_key
HAVING finding <> 'different' OR len(differing_columns) > 0
