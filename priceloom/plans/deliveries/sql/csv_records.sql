-- The fields of every complete, non-blank record. A file's header has record_no 0. The last
-- alternative of the first pattern swallows the rest of a file after a quote that never closes.
WITH syntax AS (
    SELECT '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?' AS field,
           field || '(?:,' || field || ')*\n' AS record
), split AS (
    SELECT file_id, received_at, field,
           regexp_extract_all(
               regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10),
               '(' || record || ')|(?s:.+)',
               1
           ) AS texts
    FROM export_files, syntax
), listed AS (
    SELECT file_id, received_at, field, generate_subscripts(texts, 1) AS place,
           unnest(texts) AS text
    FROM split
), parsed AS (
    SELECT file_id, received_at, place,
           [
               CASE WHEN piece[1] = '"'
                    THEN replace(regexp_replace(piece, '^"((?:[^"]|"")*)"', '\1'), '""', '"')
                    ELSE piece END
               FOR piece IN regexp_extract_all(
                   ',' || regexp_replace(text, '\r?\n$', ''), ',(' || field || ')', 1
               )
           ] AS fields
    FROM listed
    WHERE text != ''
)
SELECT file_id, received_at, fields,
       row_number() OVER (PARTITION BY file_id ORDER BY place) - 1 AS record_no
FROM (SELECT *, fields[1] AS first_field FROM parsed)
WHERE len(fields) > 1 OR {{normalized first_field}} != ''
