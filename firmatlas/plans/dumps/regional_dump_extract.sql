-- The statements for loaded tables are reused under the names that they read.
WITH dump_lines AS (FROM wrapped_lines),
parsed_lines AS $parsed_lines,
dump_records AS $dump_records,
first_file AS (FROM municipios WHERE source_file = (SELECT min(source_file) FROM municipios)),
codes AS (
    SELECT cod_munic_rf.$text FROM first_file
    WHERE nome_municipio.$folded IN ('SAO CARLOS', 'ARARAQUARA')
        AND (uf.$folded = 'SP' OR NOT EXISTS (FROM first_file WHERE uf.$folded <> ''))
), sites AS (
    SELECT *, format('{:0>8}', cnpj_basico) AS company FROM $load_establishment_files
    WHERE situacao_cadastral IN ('02', '2') AND uf = 'SP' AND codigo_municipio IN (FROM codes)
)
SELECT row_id, source_file, 'ESTABELE' AS category, company,
    [cnpj_basico, cnpj_ordem, cnpj_dv, nome_fantasia, situacao_cadastral, cnae_fiscal_principal, cnaes_secundarios,
     tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf, codigo_municipio, municipio,
     ddd_1, telefone_1, ddd_2, telefone_2, ddd_fax, fax, email] AS fields
FROM sites
UNION ALL
SELECT row_id, source_file, category, f[1], if(category = 'EMPRECSV', f[:2] || f[4:6], f[:11])
FROM dump_records JOIN (VALUES ('EMPRECSV'), ('SOCIOCSV')) categories(category) ON contains(source_file, category)
WHERE f[1] IN (SELECT company FROM sites)
