WITH halted AS (SELECT run_id FROM crawl_runs WHERE state IN ('stopped', 'failed')),
q AS (SELECT endpoint, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS key, run_id, request_id, payload
      FROM crawl_queue WHERE run_id IN (SELECT run_id FROM halted)),
qv AS (SELECT * FROM q WHERE key IS NOT NULL AND key <> ''
       AND CASE WHEN endpoint IN ('ListaTelefonica/ObterImovel', 'ListaTelefonica/ObterSetoresPorImovel')
                     OR starts_with(endpoint, 'ListaTelefonica/RetornarResultadoBusca?tipo=')
                THEN regexp_full_match(key, '[0-9]+') AND NOT regexp_full_match(key, '0+')
                WHEN endpoint = 'AutoComplete/ListarMunicipios' THEN length(key) >= 3
                ELSE true END),
done AS (SELECT DISTINCT endpoint, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS key FROM responses
         WHERE status = 200 AND body IS NOT NULL)
SELECT endpoint, key, max(run_id) AS run_id, arg_max(payload, request_id) AS payload
FROM qv WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.endpoint = qv.endpoint AND d.key = qv.key)
GROUP BY endpoint, key
