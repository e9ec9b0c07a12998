SELECT clean.*
FROM {{games}}
WHERE Price <= 19.99 AND regexp_matches(Name, 'dark|quest', 'i')
ORDER BY row_id
LIMIT 50
