-- uses: dump_file_inventory expected_dump_files
WITH categories AS (
    SELECT unnest(['ESTABELE', 'EMPRECSV', 'SOCIOCSV', 'MUNICCSV', 'CNAECSV', 'QUALSCSV', 'PAISCSV']) AS category,
        max(folder).$digits AS mirror_month
    FROM mirror_links WHERE regexp_full_match(folder, '20[0-9]{2}-[01][0-9]/')
), loaded AS (
    SELECT DISTINCT ON (category) category, month, sum(n_rows) AS n
    FROM dump_file_inventory GROUP BY category, month ORDER BY month DESC
), expected AS (
    SELECT category, count(*) AS files, count(*) FILTER (missing) AS lacking FROM expected_dump_files GROUP BY ALL
)
SELECT category, mirror_month, month.$text AS local_month, coalesce(n, 0)::BIGINT AS n_rows,
    coalesce(files, 0) AS n_expected, coalesce(lacking, 0) AS n_missing,
    CASE WHEN n IS NULL THEN 'absent' WHEN mirror_month = '' THEN 'unchecked' WHEN month <> mirror_month THEN 'outdated'
         WHEN lacking > 0 THEN 'incomplete' ELSE 'complete' END AS status
FROM categories LEFT JOIN loaded USING (category) LEFT JOIN expected USING (category)
