-- uses: current_establishments current_companies
SELECT cnpj, nome_fantasia.$trimmed AS nome_fantasia, uf, codigo_municipio, cnae_fiscal_principal,
    list_sort(list_distinct(secondary)) AS secondary_codes, active AS is_active,
    identificador_matriz_filial = '1' AS is_head_office,
    data_inicio_atividade.$date AS opened_on, data_situacao_cadastral.$date AS status_on,
    if(razao_social IS NULL, NULL, razao_social.$trimmed) AS razao_social, capital
FROM current_establishments LEFT JOIN current_companies USING (company)
