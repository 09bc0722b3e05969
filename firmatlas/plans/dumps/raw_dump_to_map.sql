-- uses: cache_entries
-- The statements for loaded tables are reused under the names that they read.
WITH dump_lines AS (FROM wrapped_lines),
parsed_lines AS $parsed_lines,
dump_records AS $dump_records,
estabelecimentos AS $load_establishment_files,
empresas AS $load_company_files,
socios AS (WITH parsed_lines AS (FROM dump_records) FROM $load_partner_files),
sites AS (SELECT DISTINCT ON (cnpj) * FROM $establishment_rows WHERE active ORDER BY row_id),
companies AS (SELECT DISTINCT ON (company) * FROM $company_rows ORDER BY row_id),
partners AS (SELECT company, list(name ORDER BY row_id) AS names FROM $partner_rows WHERE name <> '' GROUP BY ALL)
SELECT cnpj, nome_fantasia AS nome, endereco, email.$trimmed AS email, telefones_norm,
    razao_social.$text AS razao_social, porte.$text AS porte, capital_social.$text AS capital_social,
    coalesce(names, []) AS socios, lat AS latitude, lon AS longitude
FROM sites
LEFT JOIN companies USING (company)
LEFT JOIN partners USING (company)
LEFT JOIN cache_entries ON query = endereco AND located
