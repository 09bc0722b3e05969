-- uses: active_nationwide cache_entries
SELECT uf, codigo_municipio, count(*) AS n_establishments, count(*) FILTER (located) AS n_located,
    count(*) FILTER (NOT located) AS n_failed, count(*) FILTER (query IS NULL) AS n_pending,
    count(DISTINCT endereco) FILTER (query IS NULL) AS n_lookups, n_located / n_establishments AS located_share
FROM active_nationwide LEFT JOIN cache_entries ON query = endereco
GROUP BY uf, codigo_municipio
