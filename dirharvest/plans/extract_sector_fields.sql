WITH latest AS (
    SELECT endpoint, key, fetch_id, run_id, status, body, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM responses WHERE status = 200 AND body IS NOT NULL)
    WHERE rn = 1),
spages AS (
    SELECT key, TRY_CAST(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS id_setor, body FROM latest
    WHERE endpoint = 'ListaTelefonica/RetornarResultadoBusca?tipo=3' AND regexp_full_match(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+')),
sector_fields AS (
    SELECT key, id_setor,
           CASE WHEN regexp_matches(body, '<h2[^>]*class="[^"]*setortitle')
                THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<h2[^>]*class="[^"]*setortitle[^"]*"[^>]*>(.*?)</h2>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
                ELSE 'Sem nome' END AS setor,
           coalesce(CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Dados Gerais[^<]*</dt>\s*<dd[^>]*>(.*?)</dd>')
                         THEN regexp_replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Dados Gerais[^<]*</dt>\s*<dd[^>]*>(.*?)</dd>', 1), '<[^>]*>', '', 'g'), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, 'Não Encontrado') AS dados_gerais,
           coalesce(CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Telefone Principal[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Telefone Principal[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, 'Não Encontrado') AS telefone, coalesce(CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Fax[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Fax[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, 'Não Encontrado') AS fax, coalesce(CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Email Setor[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Email Setor[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, 'Não Encontrado') AS email,
           coalesce(CASE WHEN regexp_matches(body, 'id="hdCodigoImovel"[^>]*value="')
                         THEN regexp_replace(regexp_extract(body, 'id="hdCodigoImovel"[^>]*value="([^"]*)"', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, 'Não Encontrado') AS codigo_imovel
    FROM spages)
SELECT id_setor, setor, dados_gerais, telefone, fax, email, codigo_imovel FROM sector_fields
