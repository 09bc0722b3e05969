-- uses: current_establishments
WITH events AS (
    SELECT uf, match_por, data_inicio_atividade.$date AS day, 1 AS change FROM current_establishments
    UNION ALL
    SELECT uf, match_por, data_situacao_cadastral.$date, -1 FROM current_establishments
    WHERE situacao_cadastral IN ('08', '8')
), months AS (
    SELECT uf, match_por IS NOT NULL AS in_segment, date_trunc('month', day)::DATE AS month_start,
        count(*) FILTER (change = 1) AS n_opened, count(*) FILTER (change = -1) AS n_closed
    FROM events WHERE day IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(n_opened - n_closed) OVER (PARTITION BY uf, in_segment ORDER BY month_start))::BIGINT AS running_net
FROM months
