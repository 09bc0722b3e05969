-- uses: dump_records
SELECT row_id, source_file, g[1] AS cnpj_basico, g[2] AS cnpj_ordem, g[3] AS cnpj_dv,
    g[4] AS identificador_matriz_filial, g[5] AS nome_fantasia, g[6] AS situacao_cadastral,
    g[7] AS data_situacao_cadastral, g[8] AS motivo_situacao_cadastral, g[9] AS nome_cidade_exterior, g[10] AS pais,
    g[11] AS data_inicio_atividade, g[12] AS cnae_fiscal_principal, g[13] AS cnaes_secundarios,
    g[14] AS tipo_logradouro, g[15] AS logradouro, g[16] AS numero, g[17] AS complemento, g[18] AS bairro,
    g[19] AS cep, g[20] AS uf, g[21] AS codigo_municipio, g[22] AS municipio, g[23] AS ddd_1, g[24] AS telefone_1,
    g[25] AS ddd_2, g[26] AS telefone_2, g[27] AS ddd_fax, g[28] AS fax, g[29] AS email, g[30] AS situacao_especial,
    g[31] AS data_situacao_especial
FROM (SELECT *, if(width = 31, f, f[:26] || [''] || f[27:]) AS g FROM dump_records)
WHERE contains(source_file, 'ESTABELE') AND width IN (30, 31)
