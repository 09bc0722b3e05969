-- uses: parsed_lines
-- The records that a reader finds by going through each file, with their fields and the width of their file.
WITH RECURSIVE files AS (
    SELECT source_file, list(whole_line ORDER BY row_id) AS texts
    FROM parsed_lines GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_id) AS place FROM parsed_lines
), odd AS (
    -- A record has an even number of quotes, so one of several lines can only end at the next odd line.
    SELECT source_file, place, lead(place) OVER (PARTITION BY source_file ORDER BY place) AS last_place
    FROM numbered WHERE len(regexp_extract_all(line, '"')) % 2 = 1
), runs AS (
    SELECT odd.*, texts[place:last_place].array_to_string(chr(10)).regexp_replace('\r$', '') || ';' AS record
    FROM odd JOIN files USING (source_file)
    WHERE regexp_full_match(record, '(("([^"]|"")*"|[^";\n]*);)+')
), taken AS (
    FROM runs ANTI JOIN runs earlier ON earlier.source_file = runs.source_file AND earlier.last_place = runs.place
    UNION ALL
    SELECT later.* FROM taken
    JOIN runs skipped ON skipped.source_file = taken.source_file AND skipped.place = taken.last_place
    JOIN runs later ON later.source_file = taken.source_file AND later.place = skipped.last_place
), records AS (
    SELECT row_id, numbered.source_file, record IS NOT NULL AS was_cut,
        coalesce(regexp_extract_all(record, '("(?:[^"]|"")*"|[^";]*);', 1)
            .list_transform(lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)), fields) AS fields
    FROM numbered
    LEFT JOIN taken ON taken.source_file = numbered.source_file AND numbered.place BETWEEN taken.place AND last_place
    WHERE coalesce(numbered.place = taken.place, numbered.fields IS NOT NULL)
)
SELECT *, list_resize(fields, 31, '') AS f, arg_min(len(fields), row_id) OVER (PARTITION BY source_file) AS width
FROM records
