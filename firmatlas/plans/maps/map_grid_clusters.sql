-- uses: cache_entries
SELECT zoom::INT AS zoom,
    floor(lon / (90 / 2 ** zoom))::BIGINT AS cell_x, floor(lat / (90 / 2 ** zoom))::BIGINT AS cell_y,
    count(*) AS n_points, avg(lat) AS latitude, avg(lon) AS longitude
FROM (SELECT lat, lon, unnest(range(20)) AS zoom FROM cache_entries WHERE located)
GROUP BY ALL
