-- uses: listed_rows company_rows code_texts
SELECT cnpj, nome, endereco, email, razao_social.$text AS razao_social, capital_social.$text AS capital_social,
    porte.$text AS porte_empresa_txt, first_text.$text AS qualificacao_responsavel_txt
FROM (SELECT DISTINCT ON (cnpj) * FROM listed_rows ORDER BY row_id)
LEFT JOIN (
    SELECT DISTINCT ON (cnpj_basico) * FROM company_rows
    LEFT JOIN code_texts ON list = 'QUALSCSV' AND code = qualificacao_responsavel.$trimmed
    ORDER BY row_id
) ON cnpj_basico = cnpj[:8]
