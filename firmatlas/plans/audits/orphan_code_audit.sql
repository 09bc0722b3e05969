-- uses: code_texts
WITH referring(reference, target, typed) AS (
    SELECT 'estabelecimentos.cnpj_basico', 'companies', cnpj_basico FROM estabelecimentos
    UNION ALL SELECT 'estabelecimentos.codigo_municipio', 'cities', codigo_municipio FROM estabelecimentos
    UNION ALL SELECT 'estabelecimentos.cnae_fiscal_principal', 'CNAECSV', cnae_fiscal_principal FROM estabelecimentos
    UNION ALL SELECT 'empresas.qualificacao_responsavel', 'QUALSCSV', qualificacao_responsavel FROM empresas
    UNION ALL SELECT 'socios.cnpj_basico', 'companies', cnpj_basico FROM socios
    UNION ALL SELECT 'socios.cod_qualificacao_socio', 'QUALSCSV', cod_qualificacao_socio FROM socios
    UNION ALL SELECT 'socios.cod_pais', 'PAISCSV', cod_pais FROM socios
), targets(list, code) AS (
    SELECT list, code FROM code_texts
    UNION SELECT 'companies', cnpj_basico.$trimmed FROM empresas
    UNION SELECT 'cities', cod_munic_rf.$trimmed FROM municipios
)
SELECT reference, count(value) AS n_rows, count(*) FILTER (value = '') AS n_blank,
    count(*) FILTER (value <> '' AND code IS NULL) AS n_orphans,
    count(DISTINCT value) FILTER (value <> '' AND code IS NULL) AS n_orphan_values
FROM unnest([
    'estabelecimentos.cnpj_basico', 'estabelecimentos.codigo_municipio', 'estabelecimentos.cnae_fiscal_principal',
    'empresas.qualificacao_responsavel', 'socios.cnpj_basico', 'socios.cod_qualificacao_socio', 'socios.cod_pais'
]) names(reference)
LEFT JOIN (SELECT *, typed.$trimmed AS value FROM referring) USING (reference)
LEFT JOIN targets ON list = target AND code = value
GROUP BY reference
