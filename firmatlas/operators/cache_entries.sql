SELECT *, latitude.$number AS lat, longitude.$number AS lon,
    coalesce(abs(lat) <= 85 AND abs(lon) <= 180, false) AS located
FROM (
    SELECT DISTINCT ON (query.$text) query.$text AS query, latitude.$text AS latitude, longitude.$text AS longitude
    FROM geocache ORDER BY row_id
)
