WITH latest AS (
    SELECT endpoint, key, fetch_id, run_id, status, body, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM responses WHERE status = 200 AND body IS NOT NULL)
    WHERE rn = 1),
reg_rows AS (
    SELECT body FROM latest WHERE endpoint = 'api/v1/localidades/estados/35/municipios'
      AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'),
reg_items AS (SELECT unnest(json_extract(body, '$[*]')) AS e FROM reg_rows),
reg_rules AS (SELECT wrong, arg_min(fixed, (position, correction_id)) AS fixed FROM corrections
              WHERE set_name = 'registry' GROUP BY wrong),
registry AS (
    SELECT DISTINCT TRY_CAST(e->>'id' AS BIGINT) AS id_municipio, coalesce(r.fixed, e->>'nome') AS municipio_nome
    FROM reg_items LEFT JOIN reg_rules r ON r.wrong = e->>'nome')
SELECT CAST(max(length(municipio_nome)) AS INTEGER) AS max_length, count(DISTINCT municipio_nome) AS n_names FROM registry
