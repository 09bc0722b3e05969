-- uses: document_elements
SELECT map_id, position,
    (feature -> 'cnpj').$json_text AS cnpj, (feature -> 'cnpj_formatado').$json_text AS cnpj_formatado,
    (feature -> 'nome').$json_text AS nome, (feature -> 'endereco').$json_text AS endereco,
    (feature -> 'razao_social').$json_text AS razao_social, (feature -> 'porte').$json_text AS porte,
    (feature -> 'capital_social').$json_text AS capital_social,
    try_cast((feature -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((feature -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
    try_cast(regexp_extract((feature -> 'n_socios')::VARCHAR, '^-?[0-9]+$') AS INT) AS n_socios,
    [v.$json_text FOR v IN json_extract(feature, '$.emails[*]') IF json_type(v) = 'VARCHAR'] AS emails,
    [v.$json_text FOR v IN json_extract(feature, '$.phones[*]') IF json_type(v) = 'VARCHAR'] AS phones,
    [coalesce(v.$json_text, nullif((v -> 'name').$json_text, ''), nullif((v -> 'nome').$json_text, ''), '—')
        FOR v IN json_extract(feature, '$.socios[*]')] AS partner_names
FROM document_elements
