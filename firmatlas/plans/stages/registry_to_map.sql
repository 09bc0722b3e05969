-- uses: segment_by_activity enrichment_index cache_entries geocode_answer_check
WITH sites AS (
    SELECT * REPLACE (cnpj.$digits AS cnpj), endereco.$trimmed AS query FROM segment_by_activity
    WHERE length(cnpj.$digits) = 14 AND query <> ''
), addresses AS (
    SELECT DISTINCT query, 'São Carlos' AS city, 'SP' AS uf FROM sites ANTI JOIN cache_entries USING (query)
), positions AS (
    SELECT query, lat, lon FROM cache_entries
    UNION ALL
    SELECT query, latitude.$number, longitude.$number FROM $winning_answers
)
SELECT cnpj, format('{}.{}.{}/{}-{}', cnpj[:2], cnpj[3:5], cnpj[6:8], cnpj[9:12], cnpj[13:]) AS cnpj_formatado,
    nome, query AS endereco, lat AS latitude, lon AS longitude, query AS query_geocode,
    list_concat(emails, email.$pieces).$in_order_once AS emails,
    list_concat(phones, telefone_1_full.$pieces, telefone_2_full.$pieces).$in_order_once AS phones,
    razao_social, porte, capital_social, n_socios, socios
FROM sites JOIN positions USING (query) LEFT JOIN enrichment_index USING (cnpj)
WHERE lat IS NOT NULL AND lon IS NOT NULL
