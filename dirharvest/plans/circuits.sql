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
    FROM hblocks WHERE len(ps) >= 3),
region_items AS (
    SELECT key, block_no, CAST(j AS INTEGER) AS item_no, regexp_replace(regexp_split_to_array(title, '[-–]')[1], '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS raj_sigla,
           regexp_replace(replace(replace(replace(replace(replace(items[j], '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item
    FROM region_blocks, range(1, len(items) + 1) AS t(j)),
split_items AS (
    SELECT *, CASE WHEN strpos(item, '-') > 0 THEN regexp_replace(regexp_extract(item, '(?s)^(.*)-([^-]*)$', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS before,
              CASE WHEN strpos(item, '-') > 0 THEN regexp_replace(regexp_extract(item, '(?s)^(.*)-([^-]*)$', 2), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS after
    FROM region_items),
district_circuits AS (
    SELECT DISTINCT list_reduce(coalesce((SELECT list_sort(list((position, correction_id, wrong, fixed))) FROM corrections WHERE set_name = 'district'), []), lambda acc, r: replace(acc, r[3], r[4]), before) AS comarca_tjsp,
           CASE WHEN regexp_replace(after, '[^0-9]', '', 'g') = '' THEN 0
                ELSE TRY_CAST(regexp_replace(after, '[^0-9]', '', 'g') AS BIGINT) END AS id_cj
    FROM split_items WHERE after IS NOT NULL)
SELECT DISTINCT CASE WHEN regexp_replace(after, '[^0-9]', '', 'g') = '' THEN 0 ELSE TRY_CAST(regexp_replace(after, '[^0-9]', '', 'g') AS BIGINT) END AS id_cj, after AS cj_sigla, list_reduce(coalesce((SELECT list_sort(list((position, correction_id, wrong, fixed))) FROM corrections WHERE set_name = 'circuit'), []), lambda acc, r: replace(acc, r[3], r[4]), after) AS cj_nome, TRY_CAST(NULLIF(regexp_replace(raj_sigla, '[^0-9]', '', 'g'), '') AS BIGINT) AS id_raj FROM split_items WHERE after IS NOT NULL
