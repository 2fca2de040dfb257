SELECT site_id, table_name, min(data_date) AS first_data_date, max(data_date) AS last_data_date,
    count(*) AS files, bool_or(is_newest) AS is_ongoing
FROM (
    SELECT *, lead(file_id) OVER feed IS NULL AS is_newest, row_number() OVER feed
        - row_number() OVER (PARTITION BY site_id, table_name, lines ORDER BY data_date) AS streak
    FROM daily LEFT JOIN (
        SELECT file_id, list(line ORDER BY line) AS lines FROM bare GROUP BY file_id
    ) USING (file_id)
    WINDOW feed AS (PARTITION BY site_id, table_name ORDER BY data_date)
)
GROUP BY site_id, table_name, lines, streak
HAVING count(*) >= 3
