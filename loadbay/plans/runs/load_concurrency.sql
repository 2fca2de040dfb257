WITH active AS (
    SELECT *, unnest(range(date_trunc('hour', started_at), finished_at, INTERVAL 1 HOUR))
        AS hour_start
    FROM load_runs WHERE finished_at > started_at
)
SELECT hour_start, count(*) AS active_runs, max(at_once) AS peak_runs,
    first(instant ORDER BY at_once DESC, instant) AS peak_at
FROM (
    SELECT *, (SELECT count(*) FROM active o
        WHERE o.hour_start = i.hour_start AND o.started_at <= instant AND instant < o.finished_at)
            AS at_once
    FROM (SELECT hour_start, greatest(started_at, hour_start) AS instant FROM active) i
)
GROUP BY hour_start
