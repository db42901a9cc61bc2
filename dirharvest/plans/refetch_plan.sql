WITH pages AS (
    SELECT DISTINCT endpoint, key, fetched_at, fetch_id, body FROM responses WHERE status = 200 AND body IS NOT NULL),
compared AS (
    SELECT *, lag(body) OVER (PARTITION BY endpoint, key ORDER BY fetched_at, fetch_id) AS before FROM pages),
observed AS (
    SELECT endpoint, key, max(fetched_at) AS last_fetched_at, count(*) FILTER (WHERE body <> before) AS changes,
           date_diff('microsecond', min(fetched_at), max(fetched_at)) / 86400000000.0 + 1 AS watched,
           date_diff('microsecond', max(fetched_at), (SELECT max(fetched_at) FROM responses)) / 86400000000.0 AS age
    FROM compared GROUP BY endpoint, key),
rates AS (SELECT endpoint, avg(changes / watched) AS base FROM observed GROUP BY endpoint)
SELECT endpoint, key, last_fetched_at, changes, age * (changes + base) / watched AS expected
FROM observed JOIN rates USING (endpoint) ORDER BY expected DESC, last_fetched_at, endpoint, key LIMIT 1000
