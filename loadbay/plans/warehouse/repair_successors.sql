WITH catalog AS (
    SELECT table_name, list(column_name ORDER BY column_no, column_name) AS names
    FROM table_columns GROUP BY ALL
),
pairs AS (
    SELECT o.table_name AS old_table, n.table_name AS new_table, o.names AS old_names,
        n.names AS new_names
    FROM catalog o JOIN catalog n ON n.table_name = 'C2_' || o.table_name
    WHERE starts_with(o.table_name, 'NWTAP_') AND list_has_all(n.names, o.names)
        AND n.table_name IN (SELECT table_name FROM staged_rows)
),
whole_rows AS (
    SELECT table_name, etl_unique_key, cells, etl_prcs_cd, etl_batch_id,
        (etl_prcs_cd, etl_insrt_user_id, etl_src_sys_cd, etl_batch_id, etl_insrt_dttm,
            fork_extract_dttm, fork_data_date) AS audit
    FROM staged_rows
)
SELECT new_table AS table_name, lower(hex(etl_unique_key)) AS row_key,
    CASE WHEN n.cells IS NULL THEN 'insert' WHEN o.cells IS NULL THEN 'remove'
        WHEN o.audit IS DISTINCT FROM n.audit
            OR [o.cells[list_position(old_names, name)] FOR name IN old_names]
                IS DISTINCT FROM [n.cells[list_position(new_names, name)] FOR name IN old_names]
            THEN 'update'
        ELSE 'same' END AS action,
    if(o.cells IS NULL, NULL, [
        if(list_contains(old_names, name), o.cells[list_position(old_names, name)],
            n.cells[list_position(new_names, name)]) FOR name IN new_names]) AS cells,
    o.etl_prcs_cd, o.etl_batch_id
FROM (SELECT new_table, whole_rows.* FROM pairs JOIN whole_rows ON table_name = old_table) o
    FULL JOIN (SELECT new_table, whole_rows.* FROM pairs JOIN whole_rows ON table_name = new_table) n
        USING (new_table, etl_unique_key)
    JOIN pairs USING (new_table)
