SELECT Name, Price, ReviewRatio, Genres, Publisher
FROM {{games}}
WHERE Price IS NOT NULL AND ReviewRatio IS NOT NULL
ORDER BY row_id
LIMIT 2000
