-- uses: current_establishments
WITH matched AS (
    SELECT *, ['6201501', '6202300', '6311900'] AS codes,
        list_contains(codes, cnae_fiscal_principal) AS by_primary, list_has_any(codes, secondary) AS by_secondary
    FROM current_establishments WHERE active
)
SELECT cnpj, uf, codigo_municipio,
    CASE WHEN NOT by_secondary THEN 'principal' WHEN NOT by_primary THEN 'secundario' ELSE 'ambos' END AS match_por,
    [code FOR code IN codes IF list_contains(activities, code)] AS matched_codes
FROM matched
WHERE by_primary OR by_secondary
