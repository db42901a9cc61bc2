SELECT endpoint, count(DISTINCT key) + max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS n_keys, count(*) AS n_rows
FROM crawl_queue GROUP BY endpoint
