-- uses: current_partners current_companies current_establishments
SELECT name, doc, count(*) AS n_companies,
    count(*) FILTER (company IN (SELECT company FROM current_establishments WHERE active)) AS n_active,
    sum(coalesce(capital, 0)) AS capital, min(entry) AS first_entry
FROM (
    SELECT folded_name AS name, doc, company, min(data_entrada_sociedade.$date) AS entry FROM current_partners
    WHERE kind = 'Pessoa Física' AND folded_name <> '' AND doc <> '' GROUP BY ALL
)
LEFT JOIN current_companies USING (company)
GROUP BY name, doc
HAVING n_companies >= 2
