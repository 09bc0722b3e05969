-- uses: establishment_rows
WITH first_file AS (
    SELECT * FROM municipios WHERE source_file = (SELECT min(source_file) FROM municipios)
), cities AS (
    SELECT cod_munic_rf.$text AS code, arg_max(typed, row_id) AS typed
    FROM first_file JOIN (VALUES ('São Carlos'), ('Araraquara')) wanted(typed) ON nome_municipio.$folded = typed.$folded
    WHERE uf.$folded = 'SP' OR NOT EXISTS (FROM first_file WHERE uf.$folded <> '')
    GROUP BY ALL
)
SELECT DISTINCT ON (cnpj) nome_fantasia AS nome, cnpj,
    trim(before_city || ' - ' || typed || after_city, ' -,') AS endereco,
    cnae_fiscal_principal, cnaes_secundarios, typed AS municipio, uf, email.$trimmed AS email,
    ddd_1, telefone_1, ddd_2, telefone_2, fax,
    phones[1] AS telefone_1_full, phones[2] AS telefone_2_full, telefones_norm
FROM establishment_rows JOIN cities ON codigo_municipio = code
WHERE uf = 'SP' AND active
ORDER BY row_id
