-- uses: dump_file_inventory
WITH newest AS (
    SELECT lower(href) AS link, folder.$digits AS month FROM mirror_links
    WHERE regexp_full_match(folder, '20[0-9]{2}-[01][0-9]/') QUALIFY folder = max(folder) OVER ()
), expected AS (
    SELECT 'K' || month || '.' || category || link.$digits || '.csv' AS file_name, category, month
    FROM newest
    JOIN (
        VALUES ('estabelecimentos', 'ESTABELE'), ('empresas', 'EMPRECSV'), ('socios', 'SOCIOCSV')
    ) kinds(stem, category) ON regexp_full_match(link, stem || '[0-9]+\.zip')
    UNION
    SELECT 'F.K03200$Z.D' || month || '.' || category || '.csv', category, month
    FROM newest
    JOIN (
        VALUES ('municipios', 'MUNICCSV'), ('cnaes', 'CNAECSV'), ('qualificacoes', 'QUALSCSV'), ('paises', 'PAISCSV')
    ) kinds(stem, category) ON link = stem || '.zip'
)
SELECT file_name, e.category, e.month, coalesce(sum(i.n_rows), 0)::BIGINT AS n_rows, count(source_file) = 0 AS missing
FROM expected e LEFT JOIN dump_file_inventory i ON source_file = file_name
GROUP BY ALL
