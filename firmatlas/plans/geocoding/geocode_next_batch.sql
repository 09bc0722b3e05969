-- uses: geocode_pending
SELECT (row_number() OVER (ORDER BY first_row_id))::INT AS position, query, first_row_id
FROM geocode_pending
ORDER BY first_row_id
LIMIT 200
