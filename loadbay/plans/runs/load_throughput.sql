SELECT table_name, started_at::DATE AS load_date, count(*) AS runs,
    count(*) FILTER (is_clean) AS clean_runs,
    count(micros) AS timed_runs, coalesce(sum(rec_count) FILTER (micros > 0), 0)::BIGINT AS records,
    records / (sum(micros) / 1e6) AS records_per_second,
    list(micros ORDER BY micros NULLS LAST)[(95 * timed_runs + 99) // 100] / 1e6 AS p95_seconds
FROM (
    SELECT *, if(exit_code = 0 AND finished_at > started_at,
        epoch_us(finished_at) - epoch_us(started_at), NULL) AS micros
    FROM reported_runs
)
GROUP BY table_name, load_date
