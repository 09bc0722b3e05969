-- uses: geocode_pending geocode_resolve
SELECT city.$folded AS city, uf.$folded AS uf, count(*) AS n_pending,
    count(*) FILTER (provider = 'primary') AS n_primary, count(*) FILTER (provider = 'fallback') AS n_fallback,
    count(*) FILTER (provider = '') AS n_failed, (n_primary + n_fallback) / n_pending AS success_rate
FROM geocode_pending JOIN geocode_resolve USING (query)
GROUP BY 1, 2
