SELECT file_id, file_path, table_name, outcome, records,
    if(outcome IN ('loaded', 'problem'), insertable, 0) AS inserted,
    bool_or(outcome = 'loaded') OVER () AND NOT bool_or(outcome = 'problem') OVER () AS batch_closed
FROM outcomes
