SELECT *
FROM {{group_size}}
LEFT JOIN (
    SELECT Genre, count(*) AS paid_games, unnest({{price_summary}})
    FROM {{genre_occurrences}} WHERE Price > 0 GROUP BY Genre
) USING (Genre)
