-- uses: current_establishments current_companies
WITH per_company AS (
    SELECT ['city', 'state', NULL, 'country'][grouping(uf, codigo_municipio) + 1] AS level, uf, codigo_municipio, porte,
        count(*) AS n, coalesce(max(capital), 0) AS capital
    FROM current_establishments LEFT JOIN current_companies USING (company)
    WHERE active AND match_por IS NOT NULL
    GROUP BY company, porte, ROLLUP (uf, codigo_municipio)
)
SELECT level, uf.$text AS uf, codigo_municipio.$text AS codigo_municipio, porte.$text AS porte,
    sum(n)::BIGINT AS n_establishments, count(*) AS n_companies, sum(capital) AS capital
FROM per_company
GROUP BY ALL
