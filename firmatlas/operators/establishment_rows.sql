-- Every establishment row without nulls, with its number, month, address, phones and segment match.
WITH filled AS (
    SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM estabelecimentos
), parts AS (
    SELECT *,
        cep.$digits AS cep_digits,
        regexp_extract_all(cnaes_secundarios, '[0-9]{7}') AS secondary,
        string_split('6201501 6201502 6202300 6203100 6204000 6209100 6311900 6319400 6190601 6190602 '
            || '2621300 2622100 4651601 4651602 4751201 8599603 9511800 1830003 7733100', ' ') AS technology,
        list_transform(
            [[ddd_1.$digits, telefone_1.$digits], [ddd_2.$digits, telefone_2.$digits]],
            lambda p: CASE WHEN p[2] = '' THEN ''
                           WHEN p[1] <> '' AND NOT starts_with(p[2], p[1]) THEN '+55' || p[1] || p[2]
                           WHEN starts_with(p[2], '55') THEN '+' || p[2]
                           ELSE '+55' || p[2] END) AS phones
    FROM filled
)
SELECT * EXCLUDE (cep_digits, technology),
    format('{:0>8}{:0>4}{:0>2}', cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj,
    format('{:0>8}', cnpj_basico) AS company,
    $month AS month,
    situacao_cadastral IN ('02', '2') AS active,
    list_distinct(secondary || regexp_extract_all(cnae_fiscal_principal, '^[0-9]{7}$')) AS activities,
    CASE WHEN cnae_fiscal_principal IN technology AND list_has_any(secondary, technology) THEN 'ambos'
         WHEN cnae_fiscal_principal IN technology THEN 'principal'
         WHEN list_has_any(secondary, technology) THEN 'secundario' END AS match_por,
    concat_ws(';', nullif(phones[1], ''), nullif(phones[2], '')) AS telefones_norm,
    concat(nullif(tipo_logradouro.$trimmed, '') || ' ', logradouro.$trimmed, ', ' || nullif(numero.$trimmed, ''),
        ' - ' || nullif(complemento.$trimmed, ''), ' - ' || nullif(bairro.$trimmed, '')) AS before_city,
    concat('/' || nullif(uf.$trimmed, ''), ' - CEP '
        || if(length(cep_digits) = 8, cep_digits[:5] || '-' || cep_digits[6:], nullif(cep_digits, ''))) AS after_city,
    trim(concat(before_city, ' - ' || nullif(municipio.$trimmed, ''), after_city), ' -,') AS endereco
FROM parts
