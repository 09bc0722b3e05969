-- uses: current_establishments
SELECT company, count(*) AS n_establishments, count(*) FILTER (active) AS n_active,
    count(DISTINCT uf) FILTER (active AND uf.$trimmed <> '') AS n_states,
    count(DISTINCT codigo_municipio) FILTER (active AND codigo_municipio.$trimmed <> '') AS n_cities,
    min(cnpj) FILTER (identificador_matriz_filial = '1') AS head_cnpj,
    arg_min(uf, cnpj) FILTER (identificador_matriz_filial = '1') AS head_uf
FROM current_establishments
GROUP BY company
HAVING n_establishments >= 2
