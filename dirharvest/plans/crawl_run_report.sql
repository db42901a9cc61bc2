WITH d AS (SELECT DISTINCT * FROM responses),
att AS (SELECT d.run_id, count(DISTINCT fetch_id) AS attempts,
               count(DISTINCT CASE WHEN status = 200 AND body IS NOT NULL THEN fetch_id END) AS successes,
               count(DISTINCT (endpoint, key)) AS keys_fetched,
               count(DISTINCT CASE WHEN fetched_at < r.started_at THEN fetch_id END) AS late_rows
        FROM d LEFT JOIN crawl_runs r ON r.run_id = d.run_id GROUP BY d.run_id),
planned AS (SELECT DISTINCT run_id, endpoint, key FROM crawl_queue),
pl AS (SELECT run_id, count(*) AS planned,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM responses x WHERE x.endpoint = p.endpoint AND x.key = p.key)) AS unfetched
       FROM planned p GROUP BY run_id)
SELECT r.run_id, r.state, r.started_at, r.ended_at,
       coalesce(a.attempts, 0) AS attempts, coalesce(a.successes, 0) AS successes,
       coalesce(a.attempts, 0) - coalesce(a.successes, 0) AS failures, coalesce(a.keys_fetched, 0) AS keys_fetched,
       coalesce(pl.planned, 0) AS planned, coalesce(pl.unfetched, 0) AS unfetched, coalesce(a.late_rows, 0) AS late_rows
FROM crawl_runs r LEFT JOIN att a ON a.run_id = r.run_id LEFT JOIN pl ON pl.run_id = r.run_id
