WITH d AS (SELECT DISTINCT * FROM responses)
SELECT CAST(fetched_at AS DATE) AS day, endpoint,
       CASE WHEN status = 200 AND body IS NOT NULL THEN 'ok' WHEN status IS NULL THEN 'timeout'
            ELSE 'http_' || CAST(status AS VARCHAR) END AS outcome,
       count(*) AS attempts, count(DISTINCT key) AS keys
FROM d GROUP BY ALL
