WITH drawn AS (
    SELECT doc_id, ifnull(text, '') AS body, regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]') AS tokens,
        len(tokens) AS n,
        [('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS draws,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high
    FROM documents
), cut AS (
    SELECT doc_id, body, n,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
             WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        ifnull(array_to_string(tokens[1 : low], ''), '') AS before,
        ifnull(array_to_string(tokens[low + 1 : high], ''), '') AS middle,
        ifnull(array_to_string(tokens[high + 1 : n], ''), '') AS after
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(before)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || before || '<S>' || after || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || after || '<P>' || before || '<M>' || middle
                     ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
