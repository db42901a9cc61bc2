WITH latest AS (
    SELECT endpoint, key, fetch_id, run_id, status, body, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM responses WHERE status = 200 AND body IS NOT NULL)
    WHERE rn = 1),
hit_rows AS (
    SELECT endpoint, key, body FROM latest
    WHERE endpoint IN ('AutoComplete/ListarMunicipios', 'AutoComplete/ListarImoveis', 'AutoComplete/ListarSetores')
      AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'),
elements AS (SELECT endpoint, key, unnest(json_extract(body, '$[*]')) AS e FROM hit_rows),
raw_hits AS (SELECT endpoint, key, e->>'Codigo' AS code, e->>'Descricao' AS descr FROM elements),
hits AS (
    SELECT endpoint, TRY_CAST(code AS BIGINT) AS id, regexp_replace(descr, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name, min(key) AS key
    FROM raw_hits WHERE regexp_full_match(code, '[0-9]+') AND TRY_CAST(code AS BIGINT) IS NOT NULL
    GROUP BY ALL),
links(endpoint, search) AS (VALUES ('ListaTelefonica/ObterImovel', 'AutoComplete/ListarImoveis'),
                                     ('ListaTelefonica/RetornarResultadoBusca?tipo=3', 'AutoComplete/ListarSetores')),
queue_ids AS (
    SELECT DISTINCT endpoint, TRY_CAST(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS id FROM crawl_queue
    WHERE endpoint IN (SELECT endpoint FROM links) AND regexp_full_match(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+')),
fetched_ids AS (
    SELECT DISTINCT endpoint, TRY_CAST(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS id FROM responses
    WHERE status = 200 AND body IS NOT NULL
      AND endpoint IN (SELECT endpoint FROM links) AND regexp_full_match(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+')),
tried AS (SELECT * FROM queue_ids WHERE id > 0 UNION SELECT * FROM fetched_ids WHERE id > 0),
named AS (SELECT l.endpoint, h.id FROM hits h JOIN links l ON h.endpoint = l.search WHERE h.id > 0),
seen AS (SELECT endpoint, max(id) AS id FROM (SELECT * FROM tried UNION ALL SELECT * FROM named) GROUP BY endpoint),
marks AS (SELECT endpoint, id, id - 1 AS last_id FROM tried
          UNION ALL SELECT endpoint, id, id FROM seen WHERE (endpoint, id) NOT IN (SELECT (endpoint, id) FROM tried)),
ranges AS (SELECT endpoint, coalesce(lag(id) OVER (PARTITION BY endpoint ORDER BY id), 0) + 1 AS first_id, last_id FROM marks)
SELECT endpoint, first_id, last_id, last_id - first_id + 1 AS n_ids FROM ranges WHERE first_id <= last_id
