SELECT 'q3_genre_price_segments' AS mart,
       'Genre,games_count,free_games,free_pct,paid_pct,avg_price_paid,'
           || 'median_price_paid,paid_games,pct_premium_paid'
           AS header,
       count(*) AS row_count,
       coalesce(sum(n), 0)::BIGINT AS games,
       first(Genre ORDER BY n DESC, Genre) AS first_label
FROM (
    SELECT Genre, count(*) AS n
    FROM (SELECT unnest(known_tokens) AS Genre FROM {{games_of games_next}} WHERE Price >= 0)
    GROUP BY Genre
    HAVING n >= 50
)
