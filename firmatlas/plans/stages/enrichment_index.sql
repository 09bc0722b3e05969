-- uses: link_partners
-- All rows of one establishment carry the same company data and contacts.
WITH grouped AS (
    SELECT cnpj, razao_social.$trimmed AS razao_social, porte_empresa_txt.$trimmed AS porte,
        capital_social.$trimmed AS capital_social, email.$pieces.$in_order_once AS emails,
        concat_ws(';', telefone_1, telefone_2, telefone_1_full, telefone_2_full, telefones_norm)
            .$pieces.$in_order_once AS phones,
        list(nome_socio_razao_social ORDER BY row_id) AS typed
    FROM link_partners
    GROUP BY ALL
), named AS (
    SELECT *, [n.$trimmed FOR n IN typed IF n.$trimmed <> ''] AS names FROM grouped
)
SELECT cnpj, razao_social, porte, capital_social, emails, phones, len(names)::INT AS n_socios,
    CASE WHEN len(names) > 0 THEN [{name: n, emails: nullif(emails, []), phones: nullif(phones, [])} FOR n IN names]
         ELSE [{name: n, emails: NULL, phones: NULL} FOR n IN (typed.$in_order_once)[:20]] END AS socios
FROM named
