-- uses: establishment_rows
SELECT DISTINCT ON (cnpj) * FROM establishment_rows ORDER BY month DESC, row_id
