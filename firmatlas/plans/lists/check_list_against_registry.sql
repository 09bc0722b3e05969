-- uses: current_establishments
SELECT listed.row_id, listed.cnpj,
    CASE WHEN length(listed.cnpj) <> 14 THEN 'bad_number'
         WHEN month IS NULL THEN 'unknown'
         WHEN month < (SELECT max(month) FROM establishment_rows) THEN 'vanished'
         WHEN active THEN 'active'
         WHEN situacao_cadastral IN ('08', '8') THEN 'closed'
         ELSE 'inactive' END AS outcome,
    month AS last_month, nome_fantasia AS nome, endereco, if(month IS NOT NULL, email.$trimmed, NULL) AS email,
    telefones_norm
FROM (SELECT row_id, cnpj.$digits AS cnpj FROM prospects) listed
LEFT JOIN (FROM current_establishments WHERE length(cnpj) = 14) known ON known.cnpj = listed.cnpj
