-- over: sector_details, sector_catalog, building_catalog
, lists AS (
    SELECT id_imovel, body FROM (
        SELECT *, row_number() OVER (PARTITION BY id_imovel ORDER BY fetched_at DESC, fetch_id DESC) AS place
        FROM (SELECT TRY_CAST(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS id_imovel, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k, body, fetched_at, fetch_id
              FROM (SELECT * FROM responses UNION ALL SELECT * FROM building_answers)
              WHERE endpoint = 'ListaTelefonica/ObterSetoresPorImovel' AND status = 200 AND body IS NOT NULL)
        WHERE regexp_full_match(k, '[0-9]+') AND id_imovel IS NOT NULL)
    WHERE place = 1),
listed AS (
    SELECT id_imovel, json_extract_string(hit, '$.Codigo') AS code
    FROM (SELECT id_imovel, unnest(from_json(body, '["JSON"]')) AS hit FROM lists WHERE json_valid(body) AND body LIKE '[%')),
claims AS (
    SELECT id_setor, id_unidade AS id_imovel, 1 AS source FROM sector_details
    UNION SELECT CAST(code AS BIGINT), id_imovel, 2 FROM listed WHERE regexp_full_match(code, '[0-9]+')
    UNION SELECT s.id_setor, b.id_imovel, 3 FROM sector_catalog s JOIN building_catalog b
        ON b.imovel_tjsp = regexp_replace(split_part(s.setor_tjsp, '|', 2), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AND s.setor_tjsp LIKE '%|%'),
pairs AS (
    SELECT id_setor, id_imovel, bool_or(source = 1) AS on_page, bool_or(source = 2) AS in_list, bool_or(source = 3) AS in_search,
           count(*) AS n
    FROM claims GROUP BY id_setor, id_imovel)
SELECT id_setor, id_imovel, on_page, in_list, in_search,
       row_number() OVER (PARTITION BY id_setor ORDER BY n DESC, on_page DESC, in_list DESC, id_imovel) = 1 AS chosen,
       count(*) OVER (PARTITION BY id_setor) > 1 AS conflict
FROM pairs
