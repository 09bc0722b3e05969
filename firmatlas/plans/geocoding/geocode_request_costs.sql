-- uses: geocode_pending geocode_candidates geocode_resolve
SELECT (p.city).$folded AS city, (p.uf).$folded AS uf, count(DISTINCT query) AS n_addresses,
    count(c.priority) FILTER (provider <> 'primary' OR c.priority <= r.priority) AS n_primary_requests,
    count(c.priority) FILTER (provider = '' OR provider = 'fallback' AND c.priority <= r.priority)
        AS n_fallback_requests,
    (n_primary_requests + n_fallback_requests)::DOUBLE AS seconds
FROM geocode_pending p JOIN geocode_resolve r USING (query) LEFT JOIN geocode_candidates c USING (query)
GROUP BY 1, 2
