SELECT row_id, '' AS cnpj, '' AS cnpj_formatado, address AS nome, address AS endereco, lat AS latitude,
    lon AS longitude, address AS query_geocode
FROM (
    SELECT DISTINCT ON (query.$text)
        row_id, query.$trimmed AS address, latitude.$number AS lat, longitude.$number AS lon
    FROM geocache WHERE latitude <> '' AND longitude <> '' ORDER BY row_id
)
WHERE address <> '' AND lat IS NOT NULL AND lon IS NOT NULL
