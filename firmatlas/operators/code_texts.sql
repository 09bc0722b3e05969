-- Per list and trimmed code, the last text of any file and the last text of the list's first file.
SELECT list, codigo.$trimmed AS code,
    arg_max(descricao.$trimmed, row_id) AS newest_text,
    arg_max(descricao.$text, row_id) FILTER (source_file = first_file) AS first_text
FROM (
    SELECT *, min(source_file) OVER (PARTITION BY list) AS first_file
    FROM code_lists JOIN (VALUES ('QUALSCSV'), ('CNAECSV'), ('PAISCSV')) lists(list) ON contains(source_file, list)
)
GROUP BY ALL
