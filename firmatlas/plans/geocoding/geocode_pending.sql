-- uses: listed_rows cache_entries
SELECT query, min(row_id) AS first_row_id, arg_min(municipio, row_id) AS city, arg_min(uf, row_id) AS uf,
    count(*) AS n_rows
FROM listed_rows ANTI JOIN cache_entries USING (query)
WHERE query <> ''
GROUP BY query
