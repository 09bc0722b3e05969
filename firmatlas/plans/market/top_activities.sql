-- uses: current_establishments code_texts
SELECT codigo_municipio,
    (row_number() OVER (PARTITION BY codigo_municipio ORDER BY n DESC, cnae_fiscal_principal))::INT AS rank,
    cnae_fiscal_principal, newest_text.$text AS descricao, n AS n_establishments,
    n / sum(n) OVER (PARTITION BY codigo_municipio) AS share
FROM (
    SELECT codigo_municipio, cnae_fiscal_principal, count(*) AS n FROM current_establishments
    WHERE active AND codigo_municipio.$trimmed <> '' AND cnae_fiscal_principal.$trimmed <> '' GROUP BY ALL
)
LEFT JOIN code_texts ON list = 'CNAECSV' AND code = cnae_fiscal_principal.$trimmed
QUALIFY rank <= 5
