-- uses: establishment_rows
SELECT row_id, cnpj, format('{}.{}.{}/{}-{}', n[:2], n[3:5], n[6:8], n[9:12], n[13:14]) AS cnpj_formatado, endereco
FROM (SELECT *, format('{:0>14}', cnpj.$digits) AS n FROM establishment_rows)
