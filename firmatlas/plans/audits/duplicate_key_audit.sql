-- uses: establishment_rows company_rows
SELECT table_name, month, key_value, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
    count(DISTINCT [value.$text FOR value IN content]) AS n_variants, min(row_id) AS kept_row_id
FROM (
    SELECT 'estabelecimentos' AS table_name, month, cnpj AS key_value, row_id, source_file, content
    FROM establishment_rows JOIN (
        SELECT row_id,
            list_value(*COLUMNS(* EXCLUDE (row_id, source_file, cnpj_basico, cnpj_ordem, cnpj_dv))) AS content
        FROM estabelecimentos
    ) USING (row_id)
    UNION ALL
    SELECT 'empresas', month, company, row_id, source_file, content
    FROM company_rows JOIN (
        SELECT row_id, list_value(*COLUMNS(* EXCLUDE (row_id, source_file, cnpj_basico))) AS content FROM empresas
    ) USING (row_id)
)
GROUP BY ALL
HAVING n_rows > 1
