-- uses: geocode_answer_check
SELECT date_trunc('hour', make_timestamp(epoch_us(asked_at))) AS hour_start, provider, count(*) AS n_answers,
    count(*) FILTER (verdict = 'valid') AS n_valid, count(*) FILTER (verdict = 'outside') AS n_outside,
    count(*) FILTER (verdict = 'boundary') AS n_boundary,
    count(*) FILTER (verdict = 'no_coordinates') AS n_no_coordinates
FROM geocoder_answers JOIN geocode_answer_check USING (answer_id, provider)
GROUP BY ALL
