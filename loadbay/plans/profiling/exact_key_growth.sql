WITH delivered AS (
    SELECT table_name, data_date, fields[1] AS key FROM sound JOIN numbered USING (file_id)
        WHERE key <> ''
)
SELECT table_name, data_date, count(*) AS records, count(DISTINCT key) AS keys,
    (SELECT count(DISTINCT key) FROM delivered e
        WHERE e.table_name = d.table_name AND e.data_date <= d.data_date) AS keys_so_far
FROM delivered d
GROUP BY table_name, data_date
