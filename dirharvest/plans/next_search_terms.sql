WITH answers AS (
    SELECT endpoint, term, names FROM (
        SELECT endpoint, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS term,
               CASE WHEN body LIKE '[%' THEN from_json(body, '[{"Descricao": "VARCHAR"}]') ELSE [] END AS names,
               row_number() OVER (PARTITION BY endpoint, regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ORDER BY fetched_at DESC, fetch_id DESC) AS place
        FROM (SELECT * REPLACE (regexp_replace(body, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS body) FROM responses WHERE status = 200 AND endpoint LIKE 'AutoComplete/%')
        WHERE body = '"listaVazia"' OR (json_valid(body) AND body LIKE '[%'))
    WHERE place = 1),
letters AS (
    SELECT DISTINCT endpoint, letter
    FROM (SELECT endpoint, unnest(string_split(hit.Descricao, '')) AS letter FROM (SELECT endpoint, unnest(names) AS hit FROM answers))
    WHERE regexp_replace(letter, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''),
longer AS (
    SELECT a.endpoint, a.term || gap || letter AS term, a.term AS cut_term
    FROM answers a JOIN letters USING (endpoint), (VALUES (''), (' ')) AS gaps(gap) WHERE len(a.names) >= 10)
SELECT endpoint, term, cut_term FROM longer WHERE (endpoint, term) NOT IN (SELECT (endpoint, term) FROM answers)
