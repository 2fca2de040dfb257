SELECT site_id, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    count(*) AS files,
    count(DISTINCT table_name) AS table_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY arrived_at) AS session
    FROM (
        SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY site_id ORDER BY arrived_at)
            + INTERVAL 30 MINUTE AS opens
        FROM named WHERE is_regular AND ends_with(file_path, '.EXT')
    )
)
GROUP BY site_id, session
