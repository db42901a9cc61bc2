WITH ok AS (SELECT DISTINCT fetch_id, endpoint, key, fetched_at, body FROM responses
            WHERE status = 200 AND body IS NOT NULL),
seq AS (SELECT *, lag(fetch_id) OVER w AS prev_fetch_id, lag(body) OVER w AS prev_body FROM ok
        WINDOW w AS (PARTITION BY endpoint, key ORDER BY fetched_at, fetch_id))
SELECT endpoint, key, prev_fetch_id, fetch_id, fetched_at FROM seq
WHERE prev_fetch_id IS NOT NULL AND prev_body <> body
