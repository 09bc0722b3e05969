WITH texts AS (
    SELECT 'estabelecimentos' AS table_name, source_file, concat_ws('␟', *COLUMNS(*)) AS text
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM estabelecimentos)
    UNION ALL
    SELECT 'empresas', source_file, concat_ws('␟', *COLUMNS(*))
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM empresas)
    UNION ALL
    SELECT 'socios', source_file, concat_ws('␟', *COLUMNS(*))
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM socios)
    UNION ALL
    SELECT 'municipios', source_file, concat_ws('␟', *COLUMNS(*))
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM municipios)
    UNION ALL
    SELECT 'code_lists', source_file, concat_ws('␟', *COLUMNS(*))
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM code_lists)
)
SELECT table_name, source_file, count(*) AS n_rows,
    printf('%015x', (sum(('0x' || md5(text)[:15])::BIGINT) % (1::BIGINT << 60))::BIGINT) AS digest
FROM texts GROUP BY ALL
