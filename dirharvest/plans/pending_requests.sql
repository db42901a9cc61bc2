WITH trimmed AS (SELECT endpoint, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS key FROM crawl_queue),
valid AS (
    SELECT DISTINCT endpoint, key FROM trimmed
    WHERE key IS NOT NULL AND key <> ''
      AND CASE WHEN endpoint IN ('ListaTelefonica/ObterImovel', 'ListaTelefonica/ObterSetoresPorImovel')
                    OR starts_with(endpoint, 'ListaTelefonica/RetornarResultadoBusca?tipo=')
               THEN regexp_full_match(key, '[0-9]+') AND NOT regexp_full_match(key, '0+')
               WHEN endpoint = 'AutoComplete/ListarMunicipios' THEN length(key) >= 3
               ELSE true END),
clock AS (SELECT max(fetched_at) AS as_of FROM responses),
fresh AS (SELECT DISTINCT endpoint, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS key FROM responses, clock
          WHERE status = 200 AND body IS NOT NULL AND fetched_at > as_of - INTERVAL 3 DAY AND fetched_at <= as_of)
SELECT v.endpoint, v.key FROM valid v ANTI JOIN fresh f ON f.endpoint = v.endpoint AND f.key = v.key
