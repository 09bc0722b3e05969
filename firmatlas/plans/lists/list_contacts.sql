WITH numbers AS (
    SELECT *, telefones_norm.$pieces AS given, [
        CASE WHEN p[1] <> '' AND NOT starts_with(p[2], p[1]) THEN '+55' || p[1] || p[2]
             WHEN starts_with(p[2], '55') THEN '+' || p[2]
             ELSE '+55' || p[2] END
        FOR p IN [[ddd_1.$digits, telefone_1.$digits], [ddd_2.$digits, telefone_2.$digits]] IF p[2] <> ''
    ] AS built
    FROM prospects
)
SELECT row_id, list_concat(email.$pieces, email_contato.$pieces).$in_order_once AS emails,
    (CASE WHEN len(given) > 0 THEN given ELSE built END).$in_order_once AS phones
FROM numbers
