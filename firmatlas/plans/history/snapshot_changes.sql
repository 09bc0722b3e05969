-- uses: establishment_rows
WITH versions AS (
    SELECT cnpj, dense_rank() OVER (ORDER BY month DESC) AS age, min(row_id) AS row_id
    FROM establishment_rows GROUP BY cnpj, month
), cells AS (
    UNPIVOT (
        SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id, source_file, cnpj_basico, cnpj_ordem, cnpj_dv)), '')
        FROM estabelecimentos
    ) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME field VALUE content
), compared AS (
    SELECT cnpj, field, min(age) AS newest, max(age) AS oldest, min(content) <> max(content) AS differs
    FROM versions JOIN cells USING (row_id)
    WHERE age <= 2 AND EXISTS (FROM versions WHERE age = 2)
    GROUP BY ALL
)
SELECT cnpj, CASE WHEN oldest = 1 THEN 'added' WHEN newest = 2 THEN 'removed' ELSE 'changed' END AS change,
    coalesce(list(field ORDER BY field) FILTER (differs), []) AS changed_columns
FROM compared
WHERE differs OR newest = oldest
GROUP BY ALL
