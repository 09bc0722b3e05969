-- uses: cache_entries city_bounds
SELECT query, count(city)::INT AS n_boxes,
    coalesce(list_sort(list(city || '/' || uf) FILTER (city IS NOT NULL)), []) AS cities
FROM (FROM cache_entries WHERE located)
LEFT JOIN city_bounds ON lat BETWEEN south AND north AND lon BETWEEN west AND east
GROUP BY query
