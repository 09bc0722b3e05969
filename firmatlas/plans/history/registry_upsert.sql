-- uses: establishment_rows current_establishments
SELECT cnpj, row_id, nome_fantasia, situacao_cadastral, data_situacao_cadastral, cnae_fiscal_principal,
    cnaes_secundarios, logradouro, numero, cep, uf, codigo_municipio, email, first_month, month AS last_month,
    month = max(month) OVER () AS in_latest
FROM current_establishments
JOIN (SELECT cnpj, min(month) AS first_month FROM establishment_rows GROUP BY cnpj) USING (cnpj)
