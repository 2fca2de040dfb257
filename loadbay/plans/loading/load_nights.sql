WITH accepted AS (
    SELECT file_id, table_name, records, insertable,
        CASE WHEN arrived_at < TIMESTAMP '2024-02-27 00:45:00' THEN 1
            WHEN arrived_at < TIMESTAMP '2024-03-01 00:45:00' THEN 2 ELSE 3 END AS run_no
    FROM eligible
    QUALIFY row_number() OVER (
        PARTITION BY content_md5 ORDER BY run_no, entry_line_no, file_path, file_id) = 1
),
-- A run closes its batch if it has files, and no file so far had a problem.
nights AS (
    SELECT run_no, start_id,
        EXISTS (FROM accepted a WHERE a.run_no = n.run_no) AND NOT EXISTS (
            FROM accepted a WHERE a.run_no <= n.run_no AND insertable < records) AS batch_closed
    FROM (VALUES (1, '20240227004500'), (2, '20240301004500'), (3, '20240308004500'))
        n(run_no, start_id)
),
opened AS (
    SELECT *, if(lag(batch_closed, 1, true) OVER (ORDER BY run_no), start_id, NULL) AS opens
    FROM nights
)
SELECT file_id, table_name, run_no, batch_id, records, insertable AS inserted,
    if(insertable = records, 'ok', 'problem') AS verdict, batch_closed
FROM accepted JOIN (SELECT *, max(opens) OVER (ORDER BY run_no) AS batch_id FROM opened)
    USING (run_no)
