SELECT table_name, lower(hex(etl_unique_key)) AS row_key, etl_batch_id,
    coalesce(state, 'unknown') AS batch_state, (batch_state = 'closed')::BIGINT AS delivered,
    if(batch_state = 'closed', 'Y', 'N') AS etl_prcs_cd
FROM staged_rows s LEFT JOIN (
    SELECT batch_id, if(bool_or(is_problem), 'open', 'closed') AS state
    FROM (
        SELECT batch_id, starts_with(line, 'Problem') AS is_problem FROM status_lines
        UNION ALL
        SELECT batch_id, NOT is_clean FROM reported_runs WHERE is_readable
    )
    GROUP BY batch_id
) ON batch_id = etl_batch_id
WHERE starts_with(table_name, 'NWTAP_') AND s.etl_prcs_cd = 'N'
