-- uses: listed_rows list_contacts geocache_refresh
SELECT row_id, cnpj, format('{}.{}.{}/{}-{}', cnpj[:2], cnpj[3:5], cnpj[6:8], cnpj[9:12], cnpj[13:]) AS cnpj_formatado,
    nome, query AS endereco, latitude.$number AS latitude, longitude.$number AS longitude, query AS query_geocode,
    emails, phones
FROM listed_rows JOIN list_contacts USING (row_id) LEFT JOIN geocache_refresh USING (query)
WHERE query <> ''
