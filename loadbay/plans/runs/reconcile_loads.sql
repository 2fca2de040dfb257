SELECT run_id, batch_id, rec_count, processed, inserted,
    CASE WHEN is_clean THEN 'ok' WHEN is_readable THEN 'problem' ELSE 'unreadable' END AS verdict,
    if(is_clean, 'Table ' || table_name || ' successfully loaded', 'Problem loading table '
        || table_name)
        || ' from ' || file_name || '. Recs in file: ' || rec_count || '. Processed: ' || processed
        || '. Inserted: ' || inserted AS message
FROM reported_runs
