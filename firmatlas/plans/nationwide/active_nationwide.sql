-- uses: newest_active_sites
SELECT cnpj, nome_fantasia AS nome, endereco, cnae_fiscal_principal, cnaes_secundarios, codigo_municipio,
    municipio, uf, email.$trimmed AS email, telefones_norm
FROM newest_active_sites
