WITH titles AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS title
    FROM {{csv_records}}
    WHERE record_no = 0
), mapped AS (
    SELECT *, {{catalogue_name header}} AS known_as
    FROM (SELECT file_id, column_no, {{trimmed title}} AS header FROM titles)
)
SELECT file_id, column_no, header,
       coalesce(known_as, header) AS canonical,
       known_as IS NOT NULL AS kept,
       kept AND count(*) OVER (PARTITION BY file_id, known_as) > 1 AS conflict
FROM mapped
