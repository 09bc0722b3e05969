-- uses: current_partners
SELECT company, count(*) FILTER (name <> '') AS n_socios,
    coalesce((list(name ORDER BY row_id) FILTER (name <> ''))[:20], []) AS names, greatest(n_socios - 20, 0) AS n_more
FROM current_partners
GROUP BY company
