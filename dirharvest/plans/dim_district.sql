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
catalog AS (
    SELECT g.id_municipio AS id_municipio_ibge, s.id_municipio_tjsp, s.municipio_tjsp,
           g.municipio_nome AS municipio_tjsp_corrigido
    FROM registry g LEFT JOIN scraped s ON s.municipio_tjsp_corrigido = g.municipio_nome),
mpages AS (
    SELECT key, TRY_CAST(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS id_municipio_tjsp, body FROM latest
    WHERE endpoint = 'ListaTelefonica/RetornarResultadoBusca?tipo=1' AND regexp_full_match(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+')),
mparsed AS (
    SELECT key, id_municipio_tjsp, regexp_extract_all(body, '(?s)<h4[^>]*>(.*?)</h4>', 1) AS h4s,
           regexp_extract_all(body, '(?s)<span[^>]*>(.*?)</span>', 1) AS spans
    FROM mpages WHERE id_municipio_tjsp > 0),
heading AS (SELECT key, id_municipio_tjsp, spans, replace(replace(replace(replace(replace(h4s[1], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS h FROM mparsed WHERE len(h4s) = 1),
heading_parts AS (
    SELECT *, CASE WHEN strpos(h, ' - ') > 0 THEN regexp_extract(h, '(?s)^(.*) - (.*)$', 2) ELSE h END AS raj_raw,
           replace(split_part(h, ' - ', 1), 'Município ', '') AS b
    FROM heading),
juris AS (
    SELECT key, id_municipio_tjsp, spans, regexp_replace(raj_raw, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS raj,
           regexp_replace(string_split_regex(b, 'está jurisdicionado à Comarca|da Comarca')[1], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS municipio_tjsp,
           regexp_replace(string_split_regex(b, 'está jurisdicionado à Comarca|da Comarca')[-1], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS comarca_tjsp
    FROM heading_parts),
jurisdiction AS (
    SELECT *, CAST(CASE WHEN municipio_tjsp = comarca_tjsp THEN 1 ELSE 0 END AS BIGINT) AS comarca_sede FROM juris),
details AS (
    SELECT DISTINCT id_municipio_tjsp, raj, municipio_tjsp, comarca_tjsp, comarca_sede, regexp_replace(replace(replace(replace(replace(replace(s, '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS imovel
    FROM (SELECT *, unnest(spans) AS s FROM jurisdiction)),
hpages AS (
    SELECT key, fetched_at, fetch_id,
           regexp_extract_all(body, '(?s)<div[^>]*style="[^"]*background[^"]*"[^>]*>.*?</div>\s*(?:<ul[^>]*>.*?</ul>)?', 0) AS blocks
    FROM latest WHERE endpoint = 'QuemSomos/QuemSomos/RegioesAdministrativasJudiciarias'),
hblocks AS (
    SELECT key, fetched_at, fetch_id, i AS block_no, regexp_extract_all(blocks[i], '(?s)<p[^>]*>(.*?)</p>', 1) AS ps,
           CASE WHEN regexp_matches(blocks[i], '<ul')
                THEN regexp_extract_all(regexp_extract(blocks[i], '(?s)<ul[^>]*>(.*?)</ul>', 1), '(?s)<li[^>]*>(.*?)</li>', 1)
                ELSE [] END AS items
    FROM hpages, range(1, len(blocks) + 1) AS t(i)),
region_blocks AS (
    SELECT key, CAST(block_no AS INTEGER) AS block_no, regexp_replace(replace(replace(replace(replace(replace(ps[1], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title, regexp_replace(replace(replace(replace(replace(replace(ps[2], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS director,
           regexp_replace(replace(replace(replace(replace(replace(ps[3], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS email, fetched_at, fetch_id, items
    FROM hblocks WHERE len(ps) >= 3),
region_items AS (
    SELECT key, block_no, CAST(j AS INTEGER) AS item_no, regexp_replace(regexp_split_to_array(title, '[-–]')[1], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS raj_sigla,
           regexp_replace(replace(replace(replace(replace(replace(items[j], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item
    FROM region_blocks, range(1, len(items) + 1) AS t(j)),
split_items AS (
    SELECT *, CASE WHEN strpos(item, '-') > 0 THEN regexp_replace(regexp_extract(item, '(?s)^(.*)-([^-]*)$', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS before,
              CASE WHEN strpos(item, '-') > 0 THEN regexp_replace(regexp_extract(item, '(?s)^(.*)-([^-]*)$', 2), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS after
    FROM region_items),
district_circuits AS (
    SELECT DISTINCT list_reduce(coalesce((SELECT list_sort(list((position, correction_id, wrong, fixed))) FROM corrections WHERE set_name = 'district'), []), lambda acc, r: replace(acc, r[3], r[4]), before) AS comarca_tjsp,
           CASE WHEN regexp_replace(after, '[^0-9]', '', 'g') = '' THEN 0
                ELSE TRY_CAST(regexp_replace(after, '[^0-9]', '', 'g') AS BIGINT) END AS id_cj
    FROM split_items WHERE after IS NOT NULL)
SELECT DISTINCT c.id_municipio_ibge AS id_comarca_ibge, dc.id_cj, d.comarca_tjsp, c.municipio_tjsp_corrigido AS comarca_tjsp_corrigido FROM details d LEFT JOIN catalog c ON c.id_municipio_tjsp = d.id_municipio_tjsp LEFT JOIN district_circuits dc ON dc.comarca_tjsp = d.comarca_tjsp WHERE d.comarca_sede = 1
