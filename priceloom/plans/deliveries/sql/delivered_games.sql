-- The first typed record of each name to arrive.
WITH conformed AS MATERIALIZED {{conformed_records}}
SELECT * FROM {{typed_rows conformed}}
WHERE Name != ''
QUALIFY row_number() OVER (PARTITION BY Name ORDER BY received_at, file_id, record_no) = 1
