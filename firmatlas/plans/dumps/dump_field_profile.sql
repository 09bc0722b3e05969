-- uses: dump_records
WITH records AS (
    SELECT 'dump_lines' AS origin, source_file, fields FROM dump_records
    UNION ALL
    SELECT 'wrapped_lines', source_file, fields
    FROM (WITH dump_lines AS (FROM wrapped_lines), parsed_lines AS $parsed_lines FROM $dump_records)
), cells AS (
    SELECT origin, source_file, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell FROM records
), measured AS (
    SELECT *, count(filled) OVER (PARTITION BY origin, source_file, position, length(filled)) AS n_as_long
    FROM (SELECT *, if(cell.$trimmed = '', NULL, cell) AS filled FROM cells)
)
SELECT origin, source_file, position, count(*) AS n_values, count(*) - count(filled) AS n_blank,
    count(*) FILTER (regexp_full_match(cell, '[0-9]+')) AS n_digits, count(cell.$date) AS n_dates,
    count(*) FILTER (contains(cell, '@')) AS n_with_at, count(DISTINCT filled) AS n_distinct,
    coalesce(first(length(filled) ORDER BY n_as_long DESC, length(filled)), 0)::INT AS usual_length,
    coalesce(max(length(filled)), 0)::INT AS max_length
FROM measured GROUP BY ALL
