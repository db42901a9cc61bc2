WITH trimmed AS (SELECT endpoint, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS key FROM crawl_queue),
valid AS (
    SELECT DISTINCT endpoint, key FROM trimmed
    WHERE key IS NOT NULL AND key <> ''
      AND CASE WHEN endpoint IN ('ListaTelefonica/ObterImovel', 'ListaTelefonica/ObterSetoresPorImovel')
                    OR starts_with(endpoint, 'ListaTelefonica/RetornarResultadoBusca?tipo=')
               THEN regexp_full_match(key, '[0-9]+') AND NOT regexp_full_match(key, '0+')
               WHEN endpoint = 'AutoComplete/ListarMunicipios' THEN length(key) >= 3
               ELSE true END)
SELECT endpoint, key, regexp_replace(endpoint, '\?tipo=[0-9]+$', '') AS path,
       CASE WHEN endpoint IN ('api/v1/localidades/estados/35/municipios', 'QuemSomos/QuemSomos/RegioesAdministrativasJudiciarias')
            THEN 'GET' ELSE 'POST' END AS method,
       CASE WHEN endpoint IN ('api/v1/localidades/estados/35/municipios', 'QuemSomos/QuemSomos/RegioesAdministrativasJudiciarias') THEN NULL
            WHEN starts_with(endpoint, 'AutoComplete/') THEN json_object('texto', key)::VARCHAR
            WHEN regexp_matches(endpoint, '\?tipo=[0-9]+$')
                 THEN json_object('parmsEntrada', key, 'codigoTipoBusca', CAST(regexp_extract(endpoint, '\?tipo=([0-9]+)$', 1) AS INTEGER))::VARCHAR
            WHEN endpoint IN ('ListaTelefonica/ObterImovel', 'ListaTelefonica/ObterSetoresPorImovel') THEN json_object('codigo', key)::VARCHAR
       END AS body
FROM valid
