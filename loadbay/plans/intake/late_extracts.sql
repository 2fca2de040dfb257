FROM (
    SELECT file_id, table_name, data_date,
        floor((epoch_us(arrived_at) - epoch_us(extract_time)) / 1e6)::BIGINT AS lag_seconds,
        arrived_at > extract_time + INTERVAL 24 HOUR AS is_late,
        EXISTS (FROM extracts o WHERE o.site_id = e.site_id AND o.table_name = e.table_name
            AND o.data_date > e.data_date AND o.arrived_at < e.arrived_at) AS is_overtaken
    FROM extracts e WHERE well_named
)
WHERE is_late OR is_overtaken
