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
    FROM mpages WHERE id_municipio_tjsp > 0)
SELECT id_municipio_tjsp, CAST(i AS INTEGER) AS span_no, regexp_replace(replace(replace(replace(replace(replace(spans[i], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS imovel FROM mparsed, range(1, len(spans) + 1) AS t(i)
