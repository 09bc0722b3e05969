-- uses: current_establishments current_companies current_partners
WITH sites AS (
    SELECT company, count(*) AS n_establishments, count(*) FILTER (active) AS n_active
    FROM current_establishments GROUP BY ALL
), partners AS (
    SELECT company, count(*) AS n FROM current_partners GROUP BY ALL
)
SELECT company, razao_social, n_establishments, n_active, coalesce(n, 0) AS n_partners
FROM sites LEFT JOIN current_companies USING (company) LEFT JOIN partners USING (company)
