-- uses: establishment_rows
WITH facts AS (
    SELECT *, '' NOT IN (cnpj_basico, cnpj_ordem, cnpj_dv) AND regexp_full_match(cnpj, '[0-9]{14}') AS well_formed,
        [list_sum([(ascii(cnpj[i]) - 48) * (2 + (n - i) % 8) FOR i IN range(1, n + 1)]) % 11 FOR n IN [12, 13]] AS rests
    FROM establishment_rows
)
SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN NOT well_formed THEN 'id_form'
             WHEN array_to_string([if(r < 2, 0, 11 - r) FOR r IN rests], '') <> cnpj[13:] THEN 'check_digits' END,
        CASE WHEN situacao_cadastral NOT IN ('1', '2', '3', '4', '8', '01', '02', '03', '04', '08') THEN 'status' END,
        CASE WHEN data_inicio_atividade.$date IS NULL THEN 'opening_date'
             WHEN data_situacao_cadastral.$date < data_inicio_atividade.$date THEN 'date_order' END,
        CASE WHEN NOT regexp_full_match(cnae_fiscal_principal, '[0-9]{7}') THEN 'activity' END,
        CASE WHEN uf <> 'EX' AND length(cep.$digits) <> 8 THEN 'cep' END
    ]) AS rule
    FROM facts
)
WHERE rule IS NOT NULL
