-- uses: establishment_rows
SELECT row_id, email.$trimmed AS email, phones[1] AS telefone_1_full, phones[2] AS telefone_2_full, telefones_norm
FROM establishment_rows
