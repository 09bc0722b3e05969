-- uses: company_rows
SELECT DISTINCT ON (company) * FROM company_rows ORDER BY month DESC, row_id
