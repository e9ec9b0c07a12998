SELECT 'q3_market_segments' AS mart,
       'Name,Price,IsFree,Genres,PriceBand' AS header,
       count(*) AS row_count,
       count(*) AS games,
       first(Name ORDER BY row_id) AS first_label
FROM {{games}} WHERE Price >= 0
UNION ALL
SELECT 'q3_free_vs_paid', 'total_games,free_games,paid_games,free_pct,paid_pct', 1, total_games,
       NULL
FROM {{mart_free_vs_paid}}
UNION ALL
SELECT 'q3_genre_price_segments',
       'Genre,games_count,free_games,free_pct,paid_pct,avg_price_paid,'
           || 'median_price_paid,paid_games,pct_premium_paid',
       count(*), coalesce(sum(games_count), 0)::BIGINT,
       first(Genre ORDER BY games_count DESC, Genre)
FROM {{mart_genre_segments}}
