-- uses: link_partners
SELECT stage, name, count(cnpj) AS n_rows, count(DISTINCT cnpj) AS n_establishments,
    count(DISTINCT cnpj[:8]) AS n_companies
FROM (
    VALUES (0, 'estabelecimentos'), (1, 'active_by_city'), (2, 'segment_by_activity'), (3, 'enrich_with_companies'),
        (4, 'link_partners')
) stages(stage, name)
LEFT JOIN (
    SELECT 0 AS stage, cnpj FROM establishment_rows
    UNION ALL SELECT 1, cnpj FROM active_by_city
    UNION ALL SELECT 2, cnpj FROM segment_by_activity
    UNION ALL SELECT 3, cnpj FROM enrich_with_companies
    UNION ALL SELECT 4, cnpj FROM link_partners
) USING (stage)
GROUP BY ALL
