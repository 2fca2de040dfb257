SELECT host, count(*) AS attempts, count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'KILLED') AS killed,
    failed / nullif(failed + succeeded, 0) AS failure_rate,
    count(DISTINCT job_id) FILTER (status = 'FAILED') AS jobs_hit
FROM job_attempts
WHERE task_type = 'MAP' AND host IS NOT NULL
GROUP BY host
