SELECT Genre, count(*) AS games_count FROM {{genre_occurrences}} GROUP BY Genre
