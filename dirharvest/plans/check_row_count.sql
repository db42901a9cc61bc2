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
reg_rows AS (
    SELECT body FROM latest WHERE endpoint = 'api/v1/localidades/estados/35/municipios'
      AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'),
reg_items AS (SELECT unnest(json_extract(body, '$[*]')) AS e FROM reg_rows),
reg_rules AS (SELECT wrong, arg_min(fixed, (position, correction_id)) AS fixed FROM corrections
              WHERE set_name = 'registry' GROUP BY wrong),
registry AS (
    SELECT DISTINCT TRY_CAST(e->>'id' AS BIGINT) AS id_municipio, coalesce(r.fixed, e->>'nome') AS municipio_nome
    FROM reg_items LEFT JOIN reg_rules r ON r.wrong = e->>'nome'),
muni_rules AS (SELECT wrong, arg_min(fixed, (position, correction_id)) AS fixed FROM corrections
               WHERE set_name = 'municipality' GROUP BY wrong),
scraped AS (
    SELECT p.id AS id_municipio_tjsp, p.name AS municipio_tjsp, coalesce(r.fixed, p.name) AS municipio_tjsp_corrigido
    FROM (SELECT DISTINCT id, name FROM hits WHERE endpoint = 'AutoComplete/ListarMunicipios') p
    LEFT JOIN muni_rules r ON r.wrong = p.name),
catalog AS (SELECT g.id_municipio FROM registry g LEFT JOIN scraped s ON s.municipio_tjsp_corrigido = g.municipio_nome)
SELECT 'municipality_catalog' AS table_name, (SELECT count(DISTINCT id_municipio) FROM registry) AS expected,
       count(*) AS actual, count(*) = (SELECT count(DISTINCT id_municipio) FROM registry) AS ok
FROM catalog
