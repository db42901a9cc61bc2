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
    FROM btyped WHERE num_varas_instaladas IS NOT NULL AND coalesce(len(pieces), 0) <= 3),
dim_building AS (
    SELECT b.id_imovel, c.id_municipio_ibge, c.id_municipio_tjsp, b.imovel, b.telefone, b.fax, b.email, b.dist_capital,
           b.tensao_eletrica, b.endereco_lougradouro AS lougradouro, b.endereco_cep AS cep, c.municipio_tjsp_corrigido,
           b.endereco_uf AS uf, b.num_varas_instaladas, b.endereco_municipio
    FROM building_details b LEFT JOIN catalog c ON c.municipio_tjsp = b.endereco_municipio),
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
    FROM spages),
sector_kept AS (
    SELECT * FROM sector_fields
    WHERE NOT (setor = 'Sem nome' AND dados_gerais = 'Não Encontrado' AND telefone = 'Não Encontrado' AND fax = 'Não Encontrado' AND email = 'Não Encontrado'
               AND codigo_imovel = 'Não Encontrado')),
sector_typed AS (
    SELECT key, id_setor, setor, dados_gerais, regexp_replace(regexp_replace(telefone, ';$', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS telefone,
           regexp_replace(regexp_replace(fax, ';$', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS fax, regexp_replace(regexp_replace(email, ';$', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS email,
           CASE WHEN regexp_full_match(codigo_imovel, '[+-]?[0-9]+') THEN TRY_CAST(codigo_imovel AS BIGINT) END AS id_unidade
    FROM sector_kept),
sector_details AS (
    SELECT DISTINCT id_setor, setor, dados_gerais, telefone, fax, email, id_unidade FROM sector_typed
    WHERE id_unidade IS NOT NULL)
SELECT s.id_setor, s.setor, s.id_unidade AS id_imovel, b.imovel, b.id_municipio_ibge, b.id_municipio_tjsp,
       b.municipio_tjsp_corrigido, s.telefone, s.email
FROM sector_details s LEFT JOIN dim_building b ON b.id_imovel = s.id_unidade
