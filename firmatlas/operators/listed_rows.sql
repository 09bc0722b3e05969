-- The list's rows whose number has 14 digits, without nulls.
SELECT * REPLACE (cnpj.$digits AS cnpj), endereco.$trimmed AS query
FROM (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM prospects)
WHERE length(cnpj.$digits) = 14
