SELECT Genre, count(*) AS games_count, unnest({{price_summary}})
FROM {{genre_occurrences}}
WHERE Price IS NOT NULL
GROUP BY Genre
