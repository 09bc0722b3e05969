-- uses: listed_partners
SELECT row_id, cnpj, nome_socio_razao_social, doc AS doc_socio
FROM listed_partners
WHERE row_id IN (SELECT row_id FROM socios ORDER BY row_id LIMIT 50000)
