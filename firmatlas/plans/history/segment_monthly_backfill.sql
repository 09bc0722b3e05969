-- uses: establishment_rows company_rows partner_rows
WITH roles AS (
    SELECT $month AS role_month, codigo.$trimmed AS code, arg_max(descricao.$trimmed, row_id) AS role_text
    FROM code_lists WHERE contains(source_file, 'QUALSCSV') GROUP BY ALL
), sites AS (
    SELECT DISTINCT ON (month, cnpj) * FROM establishment_rows WHERE active ORDER BY row_id
), companies AS (
    SELECT DISTINCT ON (month, company) month, company, razao_social, porte, capital_social, role_text
    FROM company_rows LEFT JOIN roles ON role_month = month AND code = qualificacao_responsavel.$trimmed
    ORDER BY row_id
), partners AS (
    SELECT month, company, list({'name': name, 'role': role_text.$text} ORDER BY row_id) AS entries
    FROM partner_rows LEFT JOIN roles ON role_month = month AND code = cod_qualificacao_socio.$trimmed
    GROUP BY ALL
)
SELECT month, cnpj, nome_fantasia AS nome, uf, codigo_municipio, match_por, razao_social.$text AS razao_social,
    porte.$text AS porte, capital_social.$text AS capital_social, role_text.$text AS responsible_role,
    coalesce(len(entries), 0)::INT AS n_socios, coalesce(entries, []) AS socios
FROM sites LEFT JOIN companies USING (month, company) LEFT JOIN partners USING (month, company)
WHERE match_por IS NOT NULL
