-- uses: enrich_with_companies partner_rows code_texts
SELECT row_id, razao_social, cnpj, nome, endereco, cnae_fiscal_principal, cnaes_secundarios, municipio, uf,
    porte_empresa_txt, capital_social,
    email, ddd_1, telefone_1, ddd_2, telefone_2, fax, telefone_1_full, telefone_2_full, telefones_norm,
    identificador_socio, kind AS identificador_socio_txt, nome_socio_razao_social, doc AS doc_socio,
    cod_qualificacao_socio, (own.first_text).$trimmed AS qualificacao_socio_txt, data_entrada_sociedade,
    cod_pais, (country.first_text).$trimmed AS pais_txt,
    cpf_representante_legal.$digits AS doc_representante, nome_representante_legal,
    cod_qualificacao_representante, (proxy.first_text).$trimmed AS qualificacao_representante_txt, faixa_etaria
FROM partner_rows
JOIN (SELECT DISTINCT ON (cnpj[:8]) * FROM enrich_with_companies ORDER BY cnpj) ON cnpj_basico = cnpj[:8]
LEFT JOIN code_texts own ON own.list = 'QUALSCSV' AND own.code = cod_qualificacao_socio.$trimmed
LEFT JOIN code_texts proxy ON proxy.list = 'QUALSCSV' AND proxy.code = cod_qualificacao_representante.$trimmed
LEFT JOIN code_texts country ON country.list = 'PAISCSV' AND country.code = cod_pais.$trimmed
