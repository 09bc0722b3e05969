-- uses: current_establishments
WITH dated AS (
    SELECT uf, match_por IS NOT NULL AS in_segment, DATE '2025-09-30' AS last_day, data_inicio_atividade.$date AS opened,
        if(situacao_cadastral IN ('08', '8'), data_situacao_cadastral.$date, last_day + 1) AS ended
    FROM current_establishments
), ages AS (
    SELECT uf, in_segment, ((least(ended, last_day) - opened) // 365)::INT AS age,
        count(*) AS n_leaving, count(*) FILTER (ended <= last_day) AS n_closed
    FROM dated WHERE opened <= last_day AND opened <= ended GROUP BY ALL
), risks AS (
    SELECT uf, in_segment, age, (sum(n_leaving) OVER (PARTITION BY uf, in_segment ORDER BY age DESC))::BIGINT AS n_at_risk,
        n_closed
    FROM ages
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY uf, in_segment ORDER BY age) AS survival FROM risks
