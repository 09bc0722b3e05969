-- The rows of "addresses", which the including query defines, with the street and cep of their query.
WITH spaced AS (
    SELECT *, upper(query.$trimmed)
        .regexp_replace('((?:^|[^\pL\pN_])RUA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])AVENIDA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])AV)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])ALAMEDA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])TRAVESSA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])ESTRADA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])RODOVIA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])ROD)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])PRAÇA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])PRACA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])LARGO)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])VIA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])VIELA)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])SERVIDAO)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])SERVIDÃO)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('((?:^|[^\pL\pN_])PARQUE)([A-Z0-9])', '\1 \2', 'g')
        .regexp_replace('(^|[^\pL\pN_])KM$space*([0-9])', '\1KM \2', 'g')
        .regexp_replace('$space*-$space*[0-9]{2}$space*/$space*[A-Z]{2}$space*-?', ' ', 'g') AS line
    FROM addresses
)
SELECT * EXCLUDE (line),
    line.regexp_replace('CEP$space*[0-9]{5}-?[0-9]{3}', '').replace(' - ', ', ')
        .regexp_replace('$space*,$space*', ', ', 'g').regexp_replace('$space{2,}', ' ', 'g').trim(' ,;-') AS street,
    line.regexp_extract('CEP$space*([0-9]{5}-?[0-9]{3})', 1) AS cep
FROM spaced
