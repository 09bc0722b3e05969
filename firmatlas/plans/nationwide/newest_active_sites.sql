-- uses: establishment_rows
WITH cities AS (
    SELECT cod_munic_rf.$text AS codigo_municipio, arg_max(nome_municipio.$trimmed, row_id) AS listed
    FROM municipios GROUP BY ALL
), sites AS (
    SELECT DISTINCT ON (cnpj) *, coalesce(nullif(municipio.$trimmed, ''), listed, '') AS city
    FROM establishment_rows LEFT JOIN cities USING (codigo_municipio)
    WHERE active AND month = (SELECT max(month) FROM establishment_rows)
    ORDER BY row_id
)
SELECT * REPLACE (
    city AS municipio,
    uf.$trimmed AS uf,
    trim(concat(before_city, ' - ' || nullif(city, ''), after_city), ' -,') AS endereco
)
FROM sites
