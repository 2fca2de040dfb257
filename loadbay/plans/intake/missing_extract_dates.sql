SELECT *,
    if(EXISTS (FROM extracts e WHERE e.site_id = due.site_id AND e.table_name = due.table_name
        AND e.data_date = due.data_date), 'rejected', 'absent') AS reason,
    (SELECT max(d.data_date) FROM daily d WHERE d.site_id = due.site_id
        AND d.table_name = due.table_name
        AND d.data_date < due.data_date) AS last_good_date
FROM (
    SELECT site_id, table_name, DATE '2024-02-26' + unnest(range(7))::INT AS data_date
    FROM (SELECT DISTINCT site_id, table_name FROM extracts JOIN listed USING (table_name)
        WHERE well_named)
) due ANTI JOIN daily USING (site_id, table_name, data_date)
