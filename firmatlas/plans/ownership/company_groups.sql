-- uses: current_partners
WITH RECURSIVE ties AS (
    SELECT company, CASE WHEN kind = 'Pessoa Jurídica' AND length(doc) = 14 THEN doc[:8]
                         WHEN kind = 'Pessoa Física' AND folded_name <> '' AND doc <> ''
                             THEN min(company) OVER (PARTITION BY kind, folded_name, doc)
                         ELSE company END AS other
    FROM current_partners
), both_ways AS (
    SELECT company, other FROM ties UNION SELECT other, company FROM ties
), labels(company, group_id) USING KEY (company) AS (
    SELECT DISTINCT company, company FROM both_ways
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM labels changed JOIN both_ways USING (company) JOIN recurring.labels known ON known.company = other
    WHERE changed.group_id < known.group_id GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
