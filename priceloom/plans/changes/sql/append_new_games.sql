WITH both_exports AS (
    SELECT 1 AS export_no, * FROM games_raw
    UNION ALL BY NAME SELECT 2 AS export_no, * FROM games_next
)
SELECT export_no, row_id, clean.*
FROM {{typed_rows both_exports}}
WHERE Name != ''
QUALIFY row_number() OVER (PARTITION BY Name ORDER BY export_no, row_id) = 1
