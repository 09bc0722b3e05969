-- uses: active_by_city
WITH matched AS (
    SELECT *,
        string_split('6201501 6201502 6202300 6203100 6204000 6209100 6311900 6319400 6190601 6190602 '
            || '2621300 2622100 4651601 4651602 4751201 8599603 9511800 1830003 7733100', ' ') AS codes,
        list_contains(codes, cnae_fiscal_principal) AS by_primary,
        list_has_any(codes, regexp_extract_all(cnaes_secundarios, '[0-9]{7}')) AS by_secondary
    FROM active_by_city
)
SELECT nome, cnpj, endereco, cnae_fiscal_principal, cnaes_secundarios,
    CASE WHEN NOT by_secondary THEN 'principal' WHEN NOT by_primary THEN 'secundario' ELSE 'ambos' END AS match_por,
    municipio, uf, email, ddd_1, telefone_1, ddd_2, telefone_2, fax, telefone_1_full, telefone_2_full, telefones_norm
FROM matched
WHERE by_primary OR by_secondary
