SELECT root_cause, count(*) AS pages, min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at,
    min(url) AS example_url, rank() OVER (ORDER BY count(*) DESC)::INT AS cause_rank
FROM last_pages
WHERE root_cause IS NOT NULL
GROUP BY root_cause
