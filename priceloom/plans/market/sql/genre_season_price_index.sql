SELECT Genre,
       count(*) AS games_count,
       avg(Price) AS avg_price,
       100 * avg(Price) FILTER (ReleaseSeason = 'Winter') / avg_price AS winter_index,
       100 * avg(Price) FILTER (ReleaseSeason = 'Spring') / avg_price AS spring_index,
       100 * avg(Price) FILTER (ReleaseSeason = 'Summer') / avg_price AS summer_index,
       100 * avg(Price) FILTER (ReleaseSeason = 'Fall') / avg_price AS fall_index
FROM {{genre_occurrences}}
WHERE Price > 0 AND ReleaseSeason IS NOT NULL
GROUP BY Genre
HAVING count(*) >= 50
