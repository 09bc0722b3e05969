-- uses: parsed_lines
SELECT row_id, source_file, f[1] AS cnpj_basico, f[2] AS identificador_socio, f[3] AS nome_socio_razao_social,
    f[4] AS cnpj_cpf_socio, f[5] AS cod_qualificacao_socio, f[6] AS data_entrada_sociedade, f[7] AS cod_pais,
    f[8] AS cpf_representante_legal, f[9] AS nome_representante_legal, f[10] AS cod_qualificacao_representante,
    f[11] AS faixa_etaria
FROM parsed_lines
WHERE contains(source_file, 'SOCIOCSV') AND fields IS NOT NULL
