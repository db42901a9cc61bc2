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
    FROM (SELECT *, unnest(spans) AS s FROM jurisdiction))
SELECT id_municipio_tjsp, municipio_tjsp, comarca_tjsp, raj, comarca_sede FROM jurisdiction
