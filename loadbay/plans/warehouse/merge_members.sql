WITH target AS (
    SELECT cells[1] AS member_id, fork_data_date::DATE AS data_date,
        list_resize(cells, (SELECT count(*) FROM table_columns WHERE table_name = 'NWTAP_MEMBER'))
            AS kept
    FROM staged_rows WHERE table_name = 'NWTAP_MEMBER' AND cells[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cells[1] ORDER BY
        fork_data_date DESC NULLS LAST, fork_extract_dttm DESC NULLS LAST,
        hex(etl_unique_key) DESC) = 1
), source AS (
    SELECT cells[1] AS member_id, data_date, cells
    FROM judged SEMI JOIN daily USING (file_id)
    WHERE table_name = 'MEMBER' AND reason IS NULL AND cells[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cells[1]
        ORDER BY data_date DESC, extract_time DESC, file_path DESC, line_pos DESC, file_id DESC) = 1
)
SELECT member_id, CASE
    WHEN kept IS NULL THEN 'insert'
    WHEN cells IS NULL OR t.data_date > s.data_date THEN 'keep'
    WHEN kept IS NOT DISTINCT FROM cells THEN 'same'
    ELSE 'update' END AS action,
    if(action = 'keep', kept, s.cells) AS cells,
    if(action = 'keep', t.data_date, s.data_date) AS data_date
FROM target t FULL JOIN source s USING (member_id)
