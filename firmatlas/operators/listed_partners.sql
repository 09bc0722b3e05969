-- uses: listed_rows partner_rows
SELECT p.*, l.cnpj, l.nome
FROM partner_rows p
JOIN (SELECT DISTINCT ON (cnpj[:8]) * FROM listed_rows ORDER BY row_id) l ON p.cnpj_basico = l.cnpj[:8]
