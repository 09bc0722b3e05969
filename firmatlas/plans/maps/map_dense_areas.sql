-- uses: cache_entries
WITH RECURSIVE cells AS (
    SELECT [floor(lon * 128)::BIGINT, floor(lat * 128)::BIGINT] AS cell, count(*) AS n_points
    FROM cache_entries WHERE located GROUP BY ALL HAVING n_points >= 2
), touching AS (
    FROM (SELECT cell, unnest([[cell[1] + i // 3 - 1, cell[2] + i % 3 - 1] FOR i IN range(9)]) AS other FROM cells)
    WHERE other IN (SELECT cell FROM cells)
), labels(cell, area) USING KEY (cell) AS (
    SELECT cell, cell FROM cells
    UNION ALL
    SELECT other, min(changed.area)
    FROM labels changed JOIN touching USING (cell) JOIN recurring.labels known ON known.cell = other
    WHERE changed.area < known.area GROUP BY other
)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, n_points, area[1] AS area_x, area[2] AS area_y,
    count(*) OVER (PARTITION BY area) AS area_cells, (sum(n_points) OVER (PARTITION BY area))::BIGINT AS area_points
FROM cells JOIN labels USING (cell)
