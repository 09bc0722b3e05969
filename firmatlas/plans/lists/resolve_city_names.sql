WITH editions AS (
    SELECT source_file, bool_or(uf.$folded <> '') AS has_states FROM municipios GROUP BY ALL
), typed AS (
    SELECT DISTINCT municipio.$text AS municipio, uf.$text AS uf FROM prospects
), matches AS (
    SELECT source_file, municipio, typed.uf, list_sort(list(DISTINCT cod_munic_rf.$text)) AS codes
    FROM typed JOIN municipios m ON nome_municipio.$folded = municipio.$folded JOIN editions USING (source_file)
    WHERE NOT has_states OR (m.uf).$folded = (typed.uf).$folded
    GROUP BY ALL
)
SELECT source_file, municipio, uf, coalesce(codes, []) AS codes
FROM (SELECT *, unnest((SELECT list(source_file) FROM editions)) AS source_file FROM typed)
LEFT JOIN matches USING (source_file, municipio, uf)
