WITH latest AS (
    SELECT endpoint, key, fetch_id, run_id, status, body, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM responses WHERE status = 200 AND body IS NOT NULL)
    WHERE rn = 1),
spages AS (
    SELECT key, TRY_CAST(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS id_setor, body FROM latest
    WHERE endpoint = 'ListaTelefonica/RetornarResultadoBusca?tipo=3' AND regexp_full_match(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+')),
dls AS (
    SELECT id_setor, body,
           regexp_extract_all(body, '(?s)<dl[^>]*class="[^"]*dl-lista-telefonica[^"]*"[^>]*>.*?</dl>', 0) AS dls
    FROM spages),
entries AS (
    SELECT id_setor, i, regexp_replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(dl, '(?s)<dt[^>]*>(.*?)</dt>', 1), '<[^>]*>', '', 'g'), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS label, regexp_replace(array_to_string(list_transform(regexp_split_to_array(regexp_extract(dl, '(?s)<dd[^>]*>(.*?)</dd>', 1), '<[^>]*>'), lambda x: regexp_replace(replace(replace(replace(replace(replace(x, '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), ''), ';+$', '') AS value
    FROM (SELECT id_setor, i, dls[i] AS dl FROM dls, range(1, len(dls) + 1) AS t(i))
    WHERE regexp_matches(dl, '<dt') AND regexp_matches(dl, '<dd')),
last_entries AS (
    SELECT id_setor, i, label, value FROM (
        SELECT *, row_number() OVER (PARTITION BY id_setor, label ORDER BY i DESC) AS rn FROM entries)
    WHERE rn = 1),
maps AS (
    SELECT id_setor, map_from_entries(list(struct_pack(k := label, v := value) ORDER BY i)) AS detalhes
    FROM last_entries GROUP BY id_setor)
SELECT p.id_setor,
       CASE WHEN regexp_matches(p.body, '<h2[^>]*class="[^"]*setortitle')
            THEN regexp_replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(p.body, '(?s)<h2[^>]*class="[^"]*setortitle[^"]*"[^>]*>(.*?)</h2>', 1), '<[^>]*>', '', 'g'), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS setor,
       CASE WHEN regexp_matches(p.body, 'id="hdCodigoImovel"[^>]*value="')
            THEN regexp_extract(p.body, 'id="hdCodigoImovel"[^>]*value="([^"]*)"', 1) END AS codigo_imovel,
       coalesce(m.detalhes, MAP {}::MAP(VARCHAR, VARCHAR)) AS detalhes
FROM spages p LEFT JOIN maps m ON m.id_setor = p.id_setor
