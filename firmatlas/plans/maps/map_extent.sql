-- uses: read_map_documents
SELECT map_id, readable, source, count(position) AS n_features, count(*) FILTER (plotted) AS n_plotted,
    min(latitude) FILTER (plotted) AS south, max(latitude) FILTER (plotted) AS north,
    min(longitude) FILTER (plotted) AS west, max(longitude) FILTER (plotted) AS east
FROM (
    SELECT map_id, coalesce(json_valid(body), false) AS readable,
        coalesce(json_extract(if(readable, body, NULL), '$.meta.source_base').$json_text, '—') AS source
    FROM map_documents
)
LEFT JOIN (SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS plotted FROM read_map_documents) USING (map_id)
GROUP BY ALL
