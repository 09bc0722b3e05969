WITH counted AS (
    SELECT table_name, source_file,
        coalesce([c FOR c IN ['ESTABELE', 'EMPRECSV', 'SOCIOCSV', 'MUNICCSV', 'CNAECSV', 'QUALSCSV', 'PAISCSV']
            IF contains(source_file, c)][1], '') AS category,
        $month AS month, regexp_extract(source_file, '([0-9]+)\.csv$', 1) AS file_index, count(*) AS n_rows
    FROM (
        SELECT 'estabelecimentos' AS table_name, source_file FROM estabelecimentos
        UNION ALL SELECT 'empresas', source_file FROM empresas
        UNION ALL SELECT 'socios', source_file FROM socios
        UNION ALL SELECT 'municipios', source_file FROM municipios
        UNION ALL SELECT 'code_lists', source_file FROM code_lists
    )
    GROUP BY table_name, source_file
)
SELECT *, month <> '' AND month = max(month) OVER (PARTITION BY category) AS is_latest FROM counted
