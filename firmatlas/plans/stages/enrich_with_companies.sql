-- uses: segment_by_activity company_rows code_texts
WITH sites AS (
    SELECT DISTINCT ON (number) *, cnpj.$digits AS number FROM segment_by_activity
    WHERE length(number) = 14 ORDER BY nome, cnpj
), companies AS (
    SELECT DISTINCT ON (cnpj_basico) * FROM company_rows
    LEFT JOIN code_texts ON list = 'QUALSCSV' AND code = qualificacao_responsavel.$trimmed
    ORDER BY row_id
)
SELECT razao_social.$text AS razao_social, number AS cnpj, nome, endereco, cnae_fiscal_principal, cnaes_secundarios,
    municipio, uf, porte_empresa.$text AS porte_empresa, porte.$text AS porte_empresa_txt,
    capital_social.$text AS capital_social, qualificacao_responsavel.$text AS qualificacao_responsavel,
    first_text.$text AS qualificacao_responsavel_txt,
    email, ddd_1, telefone_1, ddd_2, telefone_2, fax, telefone_1_full, telefone_2_full, telefones_norm
FROM sites LEFT JOIN companies ON cnpj_basico = number[:8]
