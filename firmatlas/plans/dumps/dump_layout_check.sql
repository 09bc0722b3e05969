-- uses: parsed_lines
SELECT source_file, count(*) AS n_lines, count(*) FILTER (line = '') AS n_empty,
    count(*) FILTER (line <> '' AND fields IS NULL) AS n_broken, width,
    count(*) FILTER (len(fields) < width) AS n_short, count(*) FILTER (len(fields) > width) AS n_wide,
    CASE WHEN contains(source_file, 'ESTABELE') THEN width IN (30, 31)
         WHEN contains(source_file, 'EMPRECSV') THEN width = 7
         WHEN contains(source_file, 'SOCIOCSV') THEN width = 11
         ELSE regexp_matches(source_file, 'MUNICCSV|CNAECSV|QUALSCSV|PAISCSV') AND width >= 2 END AS accepted
FROM parsed_lines
GROUP BY source_file, width
