-- The best valid reply to each row of "addresses", which the including query defines.
SELECT DISTINCT ON (query) query, a.provider, priority, answer_id,
    lat.$trimmed AS latitude, lon.$trimmed AS longitude, display
FROM (
    SELECT *, unnest(['primary', 'fallback']) AS provider,
        unnest([[street, postalcode, free_text], [fallback_text]]) AS request
    FROM $address_candidates
) c
JOIN (
    SELECT *, if(provider = 'primary', [street.$text, postalcode.$text, free_text.$text], [free_text.$text]) AS request
    FROM geocoder_answers
    WHERE answer_id IN (SELECT answer_id FROM geocode_answer_check WHERE verdict = 'valid')
) a ON (a.city).$text = c.city AND (a.uf).$text = c.uf AND a.provider = c.provider AND a.request = c.request
ORDER BY a.provider = 'fallback', priority, answer_id
