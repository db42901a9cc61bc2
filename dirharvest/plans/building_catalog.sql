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
    GROUP BY ALL)
SELECT DISTINCT id AS id_imovel, name AS imovel_tjsp FROM hits WHERE endpoint = 'AutoComplete/ListarImoveis'
