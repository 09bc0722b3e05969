-- uses: dump_records
SELECT row_id, source_file, f[1] AS cnpj_basico, f[2] AS razao_social, f[3] AS natureza_juridica,
    f[4] AS qualificacao_responsavel, f[5] AS capital_social, f[6] AS porte_empresa, f[7] AS ente_federativo_responsavel
FROM dump_records
WHERE contains(source_file, 'EMPRECSV')
