-- uses: current_establishments current_partners code_texts
SELECT cnpj, p.row_id AS socio_row_id, name, doc AS doc_socio, kind, newest_text.$text AS role
FROM current_establishments JOIN current_partners p USING (company)
LEFT JOIN code_texts ON list = 'QUALSCSV' AND code = cod_qualificacao_socio.$trimmed
WHERE active
