-- Every partner row that names a company, without nulls.
SELECT *,
    format('{:0>8}', cnpj_basico) AS company,
    $month AS month,
    nome_socio_razao_social.$trimmed AS name,
    nome_socio_razao_social.$folded AS folded_name,
    cnpj_cpf_socio.$digits AS doc,
    CASE identificador_socio.$trimmed WHEN '1' THEN 'Pessoa Jurídica' WHEN '2' THEN 'Pessoa Física'
        WHEN '3' THEN 'Estrangeiro' ELSE 'Desconhecido' END AS kind
FROM (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM socios)
WHERE cnpj_basico <> ''
