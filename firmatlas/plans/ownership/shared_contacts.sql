-- uses: current_establishments
SELECT kind, value, count(DISTINCT company) AS n_companies, count(DISTINCT cnpj) AS n_establishments
FROM (
    SELECT cnpj, company, active, 'email' AS kind, unnest(lower(email).$pieces) AS value FROM current_establishments
    UNION ALL SELECT cnpj, company, active, 'phone', unnest(phones) FROM current_establishments
    UNION ALL SELECT cnpj, company, active, 'address', endereco.$folded FROM current_establishments
)
WHERE active AND value <> ''
GROUP BY ALL
HAVING n_companies >= 2
