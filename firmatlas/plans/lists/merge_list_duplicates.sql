-- uses: listed_rows
SELECT cnpj, count(*) AS n_rows,
    coalesce(arg_min(nullif(nome.$trimmed, ''), row_id), '') AS nome,
    coalesce(arg_min(nullif(endereco.$trimmed, ''), row_id), '') AS endereco,
    coalesce(arg_min(nullif(municipio.$trimmed, ''), row_id), '') AS municipio,
    coalesce(arg_min(nullif(uf.$trimmed, ''), row_id), '') AS uf,
    concat_ws(';', string_agg(email, ';' ORDER BY row_id), string_agg(email_contato, ';' ORDER BY row_id))
        .$pieces.$in_order_once AS emails,
    concat_ws(';', string_agg(telefone_1, ';' ORDER BY row_id), string_agg(telefone_2, ';' ORDER BY row_id),
        string_agg(telefones_norm, ';' ORDER BY row_id)).$pieces.$in_order_once AS phones
FROM listed_rows
GROUP BY cnpj
