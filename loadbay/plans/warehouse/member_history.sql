SELECT site_id, member_id,
    row_number() OVER (PARTITION BY site_id, member_id ORDER BY min(data_date))::INT AS version_no,
    line, min(data_date) AS valid_from, last(next_date ORDER BY data_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, record_key AS member_id,
        day_no - row_number() OVER (PARTITION BY site_id, record_key, line ORDER BY day_no)
            AS streak
    FROM (
        SELECT *, row_number() OVER site AS day_no, lead(data_date) OVER site AS next_date
        FROM daily WHERE table_name = 'MEMBER'
            WINDOW site AS (PARTITION BY site_id ORDER BY data_date)
    ) JOIN keyed USING (file_id)
)
GROUP BY site_id, member_id, line, streak
