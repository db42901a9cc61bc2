WITH latest AS (
    SELECT endpoint, key, fetch_id, run_id, status, body, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM responses WHERE status = 200 AND body IS NOT NULL)
    WHERE rn = 1),
bpages AS (
    SELECT key, TRY_CAST(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS id_imovel, body FROM latest
    WHERE endpoint = 'ListaTelefonica/ObterImovel' AND regexp_full_match(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+')),
bfields AS (
    SELECT key, id_imovel,
           CASE WHEN regexp_matches(body, '<h3[^>]*id="imovelNome"')
                THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<h3[^>]*id="imovelNome"[^>]*>(.*?)</h3>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
                ELSE 'Sem nome' END AS imovel,
           CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Endereço[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Endereço[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS endereco, CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Telefone[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Telefone[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS telefone, CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Fax[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Fax[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS fax, CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*E-mail[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*E-mail[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS email, CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Circunscrição Judiciária[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Circunscrição Judiciária[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS cj, CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Número de Varas Instaladas[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Número de Varas Instaladas[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS num_varas, CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Entrância[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Entrância[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS entrancia, CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Comarca[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Comarca[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS comarca_tjsp, CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Distância da Capital[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Distância da Capital[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS dist_capital, CASE WHEN regexp_matches(body, '(?s)<dt[^>]*>[^<]*Tensão Elétrica[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(body, '(?s)<dt[^>]*>[^<]*Tensão Elétrica[^<]*</dt>\s*<dd[^>]*>\s*<span[^>]*>(.*?)</span>', 1), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS tensao_eletrica
    FROM bpages),
building_fields AS (SELECT * FROM bfields WHERE endereco IS NOT NULL AND telefone IS NOT NULL AND fax IS NOT NULL AND email IS NOT NULL AND cj IS NOT NULL AND num_varas IS NOT NULL AND entrancia IS NOT NULL AND comarca_tjsp IS NOT NULL AND dist_capital IS NOT NULL AND tensao_eletrica IS NOT NULL),
building_records AS (
    SELECT * FROM building_fields
    WHERE NOT (imovel = '' AND telefone = 'Não Informado' AND fax = 'Não Informado' AND email = 'Não Informado' AND cj = 'Não Informado'
               AND entrancia = 'Não Informado' AND comarca_tjsp = 'Não Informado' AND dist_capital = 'Não Informado' AND tensao_eletrica = 'Não Informado')),
btyped AS (
    SELECT key, id_imovel, imovel, regexp_replace(telefone, ';$', '') AS telefone, regexp_replace(fax, ';$', '') AS fax,
           regexp_replace(email, ';$', '') AS email, cj,
           CASE WHEN regexp_full_match(num_varas, '[+-]?[0-9]+') THEN TRY_CAST(num_varas AS BIGINT) END AS num_varas_instaladas,
           entrancia, comarca_tjsp,
           TRY_CAST(NULLIF(regexp_extract(dist_capital, '([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS dist_capital,
           tensao_eletrica,
           CASE WHEN strpos(endereco, ' - CEP ') > 0 THEN endereco[1:strpos(endereco, ' - CEP ') - 1] ELSE endereco END
               AS endereco_lougradouro,
           CASE WHEN strpos(endereco, ' - CEP ') > 0 THEN string_split(substr(endereco, strpos(endereco, ' - CEP ') + 7), ' - ') END AS pieces
    FROM building_records),
building_details AS (
    SELECT DISTINCT id_imovel, imovel, telefone, fax, email, cj, num_varas_instaladas, entrancia, comarca_tjsp, dist_capital,
           tensao_eletrica, endereco_lougradouro, pieces[1] AS endereco_cep, pieces[2] AS endereco_municipio,
           pieces[3] AS endereco_uf
    FROM btyped WHERE num_varas_instaladas IS NOT NULL AND coalesce(len(pieces), 0) <= 3)
SELECT * FROM building_details
