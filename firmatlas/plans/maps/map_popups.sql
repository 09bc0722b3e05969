-- uses: read_map_documents
WITH shown AS (
    SELECT *, coalesce(nullif(n_socios, 0), len(partner_names)) AS n, [
        [value.$text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
            .replace(chr(39), '&#39;') FOR value IN texts]
        FOR texts IN [
            [coalesce(nullif(razao_social, ''), nullif(nome, ''), '—'), coalesce(nullif(cnpj_formatado, ''), cnpj),
                endereco, porte, capital_social],
            emails, phones, partner_names[:20]
        ]
    ] AS escaped
    FROM read_map_documents WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT map_id, position, escaped[1][1] AS title, escaped[1][2] AS cnpj_text, escaped[1][3] AS endereco,
    escaped[1][4] AS porte, escaped[1][5] AS capital_social, escaped[2] AS emails, escaped[3] AS phones,
    n::INT AS n_partners, escaped[4] AS partners, greatest(n - 20, 0)::INT AS n_more,
    'https://maps.example/search/?api=1&query=' || latitude || ',' || longitude AS link
FROM shown
