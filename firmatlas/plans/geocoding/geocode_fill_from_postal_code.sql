-- uses: cache_entries
WITH entries AS (
    SELECT *, regexp_extract(upper(query), 'CEP$space*[0-9]{5}-?[0-9]{3}').$digits AS cep FROM cache_entries
)
SELECT query, cep, coalesce(n, 0) AS n_points, y AS latitude, x AS longitude
FROM entries LEFT JOIN (
    SELECT cep, count(*) AS n, median(lat) AS y, median(lon) AS x FROM entries WHERE located AND cep <> '' GROUP BY cep
) USING (cep)
WHERE NOT located
