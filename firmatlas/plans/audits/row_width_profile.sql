SELECT source_file, count(*) AS n_rows, sum(width)::BIGINT AS total_bytes, avg(width) AS mean_bytes,
    max(width) AS max_bytes
FROM (
    SELECT source_file, strlen(concat(cnpj_basico, cnpj_ordem, cnpj_dv, nome_fantasia, situacao_cadastral,
        cnae_fiscal_principal, cnaes_secundarios, tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf,
        codigo_municipio, municipio)) AS width
    FROM estabelecimentos
)
GROUP BY source_file
