-- uses: current_partners
WITH RECURSIVE links AS (
    SELECT DISTINCT company, doc[:8] AS owner FROM current_partners
    WHERE kind = 'Pessoa Jurídica' AND length(doc) = 14 AND company <> doc[:8]
), chains(company, owner, depth) USING KEY (company, owner) AS (
    SELECT company, owner, 1 FROM links
    UNION ALL
    SELECT DISTINCT c.company, l.owner, c.depth + 1
    FROM chains c JOIN links l ON l.company = c.owner
    ANTI JOIN recurring.chains known ON known.company = c.company AND known.owner = l.owner
    WHERE c.company <> l.owner
)
SELECT *, owner NOT IN (SELECT company FROM links) AS is_top,
    EXISTS (FROM chains back WHERE back.company = c.owner AND back.owner = c.company) AS is_circular
FROM chains c
