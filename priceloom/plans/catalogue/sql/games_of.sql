-- The first typed row of each name in the export @1.
SELECT * FROM {{typed_rows @1}}
WHERE Name != ''
QUALIFY row_number() OVER (PARTITION BY Name ORDER BY row_id) = 1
