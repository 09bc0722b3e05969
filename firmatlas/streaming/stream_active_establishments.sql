-- uses: establishment_rows
SELECT DISTINCT ON (cnpj) cnpj, row_id, source_file, nome_fantasia AS nome, endereco, uf, codigo_municipio
FROM establishment_rows
WHERE active
ORDER BY row_id
