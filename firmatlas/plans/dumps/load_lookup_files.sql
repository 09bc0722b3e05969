-- uses: parsed_lines
SELECT DISTINCT ON (source_file, codigo) source_file, (f[1]).$trimmed AS codigo, (f[2]).$trimmed AS descricao,
    if(contains(source_file, 'MUNICCSV') AND width >= 3, (f[3]).$trimmed, '') AS uf, (f[2]).$folded AS descricao_norm
FROM parsed_lines
WHERE regexp_matches(source_file, 'MUNICCSV|CNAECSV|QUALSCSV|PAISCSV') AND fields IS NOT NULL AND width >= 2
ORDER BY row_id DESC
