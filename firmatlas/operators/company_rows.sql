-- Every company row that names a company, without nulls.
SELECT *,
    format('{:0>8}', cnpj_basico) AS company,
    $month AS month,
    capital_social.$amount AS capital,
    CASE WHEN porte_empresa IN ('00', '0') THEN 'Não informado'
         WHEN porte_empresa IN ('01', '1') THEN 'Microempresa'
         WHEN porte_empresa IN ('03', '3') THEN 'Empresa de Pequeno Porte'
         WHEN porte_empresa IN ('05', '5') THEN 'Demais'
         ELSE 'Desconhecido' END AS porte
FROM (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM empresas)
WHERE cnpj_basico <> ''
