WITH latest AS (
    SELECT endpoint, key, body
    FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, key ORDER BY fetched_at DESC, fetch_id DESC) AS place
          FROM responses WHERE status = 200 AND body IS NOT NULL AND endpoint LIKE 'AutoComplete/%')
    WHERE place = 1 AND json_valid(body) AND body LIKE '[%'),
found AS (
    SELECT DISTINCT endpoint, key, TRY_CAST(hit->>'Codigo' AS BIGINT) AS id
    FROM (SELECT endpoint, key, unnest(json_extract(body, '$[*]')) AS hit FROM latest)
    WHERE regexp_full_match(hit->>'Codigo', '[0-9]+')),
times AS (SELECT endpoint, id, count(*) AS times FROM found WHERE id IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT *, (searches - 1) / searches AS share, share * once * (once - 1) / (2 * (twice + 1)) AS unseen,
           unseen + pow(share * (2 * once - 1) / (2 * (twice + 1)), 2) * once
               + pow(share * once * (once - 1) / (2 * pow(twice + 1, 2)), 2) * twice AS variance
    FROM (SELECT endpoint, count(*) AS ids, count(*) FILTER (times = 1) AS once, count(*) FILTER (times = 2) AS twice FROM times GROUP BY 1)
    JOIN (SELECT endpoint, count(DISTINCT key) AS searches FROM found WHERE id IS NOT NULL GROUP BY 1) USING (endpoint)),
spreads AS (SELECT *, CASE WHEN unseen > 0 THEN exp(1.96 * sqrt(ln(1 + variance / pow(unseen, 2)))) ELSE 1 END AS spread FROM counts)
SELECT endpoint, searches, ids, once, twice, ids + round(unseen)::BIGINT AS estimated, ids + round(unseen / spread)::BIGINT AS low,
       ids + round(unseen * spread)::BIGINT AS high
FROM spreads
