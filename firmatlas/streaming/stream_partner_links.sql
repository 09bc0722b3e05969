-- uses: listed_partners
SELECT row_id, source_file, cnpj, nome, nome_socio_razao_social, doc AS doc_socio, kind AS identificador_socio_txt
FROM listed_partners
