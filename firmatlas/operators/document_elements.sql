-- Every element of the features array of every readable map document.
SELECT map_id, (generate_subscripts(features, 1) - 1)::INT AS position, unnest(features) AS feature
FROM (SELECT map_id, json_extract(if(json_valid(body), body, NULL), '$.features[*]') AS features FROM map_documents)
