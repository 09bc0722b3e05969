-- uses: newest_active_sites current_companies current_partners cache_entries
SELECT cnpj, company, nome_fantasia AS nome, endereco, municipio, uf, match_por, razao_social.$text AS razao_social,
    porte.$text AS porte, capital_social.$text AS capital_social, coalesce(n, 0)::INT AS n_socios,
    lat AS latitude, lon AS longitude
FROM newest_active_sites
LEFT JOIN current_companies USING (company)
LEFT JOIN (SELECT company, count(*) AS n FROM current_partners WHERE name <> '' GROUP BY ALL) USING (company)
LEFT JOIN cache_entries ON query = endereco AND located
WHERE match_por IS NOT NULL
