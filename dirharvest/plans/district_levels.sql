-- over: dim_district, building_details
, shown AS (
    SELECT comarca_tjsp, entrancia, count(DISTINCT id_imovel) AS n FROM building_details
    WHERE entrancia NOT IN ('', 'Não Informado') GROUP BY ALL)
SELECT d.comarca_tjsp, s.entrancia, coalesce(t.n, 0) AS imoveis, coalesce(s.n, 0) AS imoveis_iguais
FROM (SELECT DISTINCT comarca_tjsp FROM dim_district) d
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY comarca_tjsp ORDER BY n DESC, entrancia) AS place FROM shown) s
    ON s.comarca_tjsp = d.comarca_tjsp AND s.place = 1
LEFT JOIN (SELECT comarca_tjsp, count(DISTINCT id_imovel) AS n FROM building_details
           WHERE entrancia NOT IN ('', 'Não Informado') GROUP BY ALL) t ON t.comarca_tjsp = d.comarca_tjsp
