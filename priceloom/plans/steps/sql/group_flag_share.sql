SELECT Genre,
       count(*) AS games_count,
       count(*) FILTER (IsFree) AS free_games,
       free_games / games_count * 100 AS free_pct
FROM {{genre_occurrences}}
GROUP BY Genre
