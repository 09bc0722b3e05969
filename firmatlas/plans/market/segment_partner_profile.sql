-- uses: current_establishments current_partners code_texts
SELECT kind, newest_text.$text AS country, faixa_etaria.$trimmed AS age_band, count(*) AS n_partners,
    count(DISTINCT company) AS n_companies
FROM current_partners LEFT JOIN code_texts ON list = 'PAISCSV' AND code = cod_pais.$trimmed
WHERE company IN (SELECT company FROM current_establishments WHERE active AND match_por IS NOT NULL)
GROUP BY ALL
