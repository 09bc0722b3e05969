-- Every dump line with its fields, null unless it is well-formed, and the width of its file.
WITH decoded AS (
    SELECT row_id, source_file,
        regexp_extract_all(hex(raw_line), '..').list_transform(lambda byte: chr(('0x' || byte)::INT))
            .array_to_string('').$text AS whole_line,
        whole_line.regexp_replace('\r$', '') AS line
    FROM dump_lines
), split AS (
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);)+') THEN
        regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1)
            .list_transform(lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM decoded
)
SELECT *, list_resize(fields, 31, '') AS f,
    coalesce(arg_min(len(fields), row_id) OVER (PARTITION BY source_file), 0)::INT AS width
FROM split
