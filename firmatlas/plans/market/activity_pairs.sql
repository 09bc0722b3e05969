-- uses: current_establishments
WITH declared AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n
    FROM (SELECT cnpj, unnest(activities) AS code FROM current_establishments WHERE active)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT cnpj) FROM declared) / (a.n * b.n) AS lift
FROM declared a JOIN declared b ON a.cnpj = b.cnpj AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
