WITH latest AS (
    SELECT endpoint, key, fetch_id, run_id, status, body, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM responses WHERE status = 200 AND body IS NOT NULL)
    WHERE rn = 1),
hpages AS (
    SELECT key, fetched_at, fetch_id,
           regexp_extract_all(body, '(?s)<div[^>]*style="[^"]*background[^"]*"[^>]*>.*?</div>\s*(?:<ul[^>]*>.*?</ul>)?', 0) AS blocks
    FROM latest WHERE endpoint = 'QuemSomos/QuemSomos/RegioesAdministrativasJudiciarias'),
hblocks AS (
    SELECT key, fetched_at, fetch_id, i AS block_no, regexp_extract_all(blocks[i], '(?s)<p[^>]*>(.*?)</p>', 1) AS ps,
           CASE WHEN regexp_matches(blocks[i], '<ul')
                THEN regexp_extract_all(regexp_extract(blocks[i], '(?s)<ul[^>]*>(.*?)</ul>', 1), '(?s)<li[^>]*>(.*?)</li>', 1)
                ELSE [] END AS items
    FROM hpages, range(1, len(blocks) + 1) AS t(i)),
region_blocks AS (
    SELECT key, CAST(block_no AS INTEGER) AS block_no, regexp_replace(replace(replace(replace(replace(replace(ps[1], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title, regexp_replace(replace(replace(replace(replace(replace(ps[2], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS director,
           regexp_replace(replace(replace(replace(replace(replace(ps[3], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS email, fetched_at, fetch_id, items
    FROM hblocks WHERE len(ps) >= 3)
SELECT text,
       CASE WHEN text IS NULL THEN NULL
            WHEN (CASE WHEN strpos(text, ')') > 0 THEN strpos(text, ')') - 1 ELSE length(text) - 1 END) > strpos(text, '(')
            THEN substr(text, strpos(text, '(') + 1,
                        (CASE WHEN strpos(text, ')') > 0 THEN strpos(text, ')') - 1 ELSE length(text) - 1 END) - strpos(text, '('))
            ELSE '' END AS inner
FROM (SELECT DISTINCT email AS text FROM region_blocks)
