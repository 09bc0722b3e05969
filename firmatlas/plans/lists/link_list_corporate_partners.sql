-- uses: listed_partners code_texts
SELECT row_id, cnpj, nome, nome_socio_razao_social, doc AS doc_socio, first_text.$trimmed AS qualificacao_socio_txt,
    cpf_representante_legal.$digits AS doc_representante, cod_pais, '' AS pais_txt
FROM listed_partners LEFT JOIN code_texts ON list = 'QUALSCSV' AND code = cod_qualificacao_socio.$trimmed
WHERE identificador_socio = '1'
