-- uses: establishment_rows
WITH calendar AS (
    SELECT month, lead(month) OVER (ORDER BY month) AS next_month FROM (SELECT DISTINCT month FROM establishment_rows)
), versions AS (
    SELECT DISTINCT ON (cnpj, month) cnpj, month, next_month,
        [situacao_cadastral, cnae_fiscal_principal, codigo_municipio] AS state
    FROM establishment_rows JOIN calendar USING (month) ORDER BY row_id
), marked AS (
    SELECT *, lag(next_month) OVER w IS DISTINCT FROM month OR lag(state) OVER w <> state AS starts
    FROM versions WINDOW w AS (PARTITION BY cnpj ORDER BY month)
)
SELECT cnpj, min(month) AS valid_from, arg_max_null(next_month, month) AS valid_to,
    state[1] AS situacao_cadastral, state[2] AS cnae_fiscal_principal, state[3] AS codigo_municipio
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY cnpj ORDER BY month) AS run FROM marked)
GROUP BY cnpj, run, state
