-- uses: current_establishments
WITH names AS (
    SELECT *, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS grams
    FROM (
        SELECT row_id, NULL AS cnpj, municipio.$folded AS city, uf.$folded AS state, nome.$folded AS name
        FROM prospects p WHERE length((p.cnpj).$digits) <> 14
        UNION ALL
        SELECT NULL, cnpj, municipio.$folded, uf.$folded, nome_fantasia.$folded FROM current_establishments
    )
    WHERE city <> '' AND length(name) >= 3
)
SELECT a.row_id, b.cnpj, len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams) AS similarity
FROM names a JOIN names b USING (city, state)
WHERE a.row_id IS NOT NULL AND b.cnpj IS NOT NULL AND similarity >= 0.7
