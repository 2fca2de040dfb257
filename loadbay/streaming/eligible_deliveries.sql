SELECT content_md5, count(*) OVER (PARTITION BY content_md5) AS deliveries, records, file_id,
    insertable AS inserted
FROM eligible
