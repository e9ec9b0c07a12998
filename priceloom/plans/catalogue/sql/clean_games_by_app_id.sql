SELECT app_id, row_id, clean.*
FROM {{typed_rows games_raw}}
WHERE Name != '' AND app_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY row_id) = 1
