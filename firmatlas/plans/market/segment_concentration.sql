-- uses: current_establishments
SELECT *, n_segment / n_active AS share, share / nullif(sum(n_segment) OVER () / sum(n_active) OVER (), 0) AS quotient
FROM (
    SELECT codigo_municipio, count(*) AS n_active, count(match_por) AS n_segment
    FROM current_establishments WHERE active GROUP BY ALL
)
