-- uses: city_bounds
SELECT answer_id, provider, south IS NOT NULL AS has_box,
    CASE WHEN y IS NULL OR x IS NULL THEN 'no_coordinates'
         WHEN y < south OR y > north OR x < west OR x > east THEN 'outside'
         WHEN south IS NULL AND provider = 'primary' AND place_class = 'boundary'
             AND place_type IN ('administrative', 'city', 'town', 'municipality') THEN 'boundary'
         ELSE 'valid' END AS verdict
FROM (
    SELECT * REPLACE (city.$folded AS city, uf.$folded AS uf), lat.$number AS y, lon.$number AS x FROM geocoder_answers
)
LEFT JOIN city_bounds USING (city, uf)
