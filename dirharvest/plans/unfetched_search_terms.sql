WITH latest AS (
    SELECT endpoint, key, fetch_id, run_id, status, body, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM responses WHERE status = 200 AND body IS NOT NULL)
    WHERE rn = 1),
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
names AS (SELECT DISTINCT imovel FROM details WHERE imovel IS NOT NULL),
longest_name AS (SELECT max(length(imovel)) AS longest FROM names),
words AS (
    SELECT lower(w) AS w
    FROM (SELECT unnest(regexp_split_to_array(regexp_replace(imovel, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS w FROM names)
    WHERE length(w) >= 5),
word_terms AS (SELECT DISTINCT left(w, k) AS term FROM words, longest_name, range(4, longest_name.longest) AS r(k)),
reg_rows AS (
    SELECT body FROM latest WHERE endpoint = 'api/v1/localidades/estados/35/municipios'
      AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'),
reg_items AS (SELECT unnest(json_extract(body, '$[*]')) AS e FROM reg_rows),
reg_rules AS (SELECT wrong, arg_min(fixed, (position, correction_id)) AS fixed FROM corrections
              WHERE set_name = 'registry' GROUP BY wrong),
registry AS (
    SELECT DISTINCT TRY_CAST(e->>'id' AS BIGINT) AS id_municipio, coalesce(r.fixed, e->>'nome') AS municipio_nome
    FROM reg_items LEFT JOIN reg_rules r ON r.wrong = e->>'nome'),
l AS (SELECT max(length(municipio_nome)) AS longest FROM registry),
t AS (SELECT regexp_replace(left(municipio_nome, k), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS term
      FROM registry, l, range(3, l.longest) AS r(k) WHERE municipio_nome IS NOT NULL),
name_terms AS (SELECT DISTINCT term FROM t WHERE term <> ''),
generated AS (
    SELECT 'AutoComplete/ListarMunicipios' AS endpoint, term FROM name_terms
    UNION
    SELECT 'AutoComplete/ListarImoveis' AS endpoint, term FROM word_terms),
planned AS (
    SELECT DISTINCT endpoint, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS term FROM crawl_queue
    WHERE key IS NOT NULL AND regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
      AND CASE WHEN endpoint IN ('ListaTelefonica/ObterImovel', 'ListaTelefonica/ObterSetoresPorImovel')
                    OR starts_with(endpoint, 'ListaTelefonica/RetornarResultadoBusca?tipo=')
               THEN regexp_full_match(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+') AND NOT regexp_full_match(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0+')
               WHEN endpoint = 'AutoComplete/ListarMunicipios' THEN length(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) >= 3
               ELSE true END),
fetched AS (
    SELECT DISTINCT endpoint, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS term FROM responses WHERE status = 200 AND body IS NOT NULL),
flagged AS (
    SELECT g.endpoint, g.term, p.term IS NOT NULL AS planned, f.term IS NOT NULL AS fetched
    FROM generated g
    LEFT JOIN planned p ON p.endpoint = g.endpoint AND p.term = g.term
    LEFT JOIN fetched f ON f.endpoint = g.endpoint AND f.term = g.term)
SELECT endpoint, term, planned, fetched FROM flagged WHERE NOT planned OR NOT fetched
