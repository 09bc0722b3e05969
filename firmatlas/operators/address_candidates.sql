-- The requests for the rows of "addresses", which the including query defines.
SELECT query, priority, city, uf,
    if(priority IN (1, 2), c.street, '') AS street,
    if(priority IN (1, 3), cep, '') AS postalcode,
    if(priority = 4, c.street || ', ' || town, '') AS free_text,
    CASE priority WHEN 1 THEN concat_ws(', ', c.street, town, cep, town)
                  WHEN 3 THEN concat_ws(', ', cep, town, town)
                  ELSE concat_ws(', ', c.street, town, town) END AS fallback_text
FROM (SELECT *, city || ', ' || uf || ', Brasil' AS town, unnest([1, 2, 3, 4]) AS priority FROM $cleaned_addresses) c
WHERE (priority = 3 OR c.street <> '') AND (priority IN (2, 4) OR cep <> '')
