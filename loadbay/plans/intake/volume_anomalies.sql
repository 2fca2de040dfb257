SELECT *, records / baseline AS ratio,
    CASE WHEN ratio < 0.5 THEN 'low' WHEN ratio > 2 THEN 'high' ELSE 'normal' END AS verdict
FROM (
    SELECT file_id, table_name, data_date, records, median(records) OVER earlier AS baseline
    FROM daily
    WINDOW earlier AS (
        PARTITION BY site_id, table_name ORDER BY data_date ROWS BETWEEN 5 PRECEDING
            AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 2
)
