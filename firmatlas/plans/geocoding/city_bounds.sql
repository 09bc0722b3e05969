WITH first_replies AS (
    SELECT DISTINCT ON (1, 2) city.$folded AS city, uf.$folded AS uf, [edge.$number FOR edge IN boundingbox] AS edges
    FROM city_boxes ORDER BY box_id
)
SELECT city, uf, box IS NOT NULL AS has_box, box[3] AS west, box[1] AS south, box[4] AS east, box[2] AS north
FROM (SELECT *, if(len(edges) = 4 AND list_count(edges) = 4, edges, NULL) AS box FROM first_replies)
