SELECT 'q2_reviews_features' AS mart,
       'Name,Price,ReviewRatio,TotalReviews,Genres' AS header,
       count(*) AS row_count,
       count(*) AS games,
       first(Name ORDER BY row_id) AS first_label
FROM {{games}} WHERE Price IS NOT NULL AND well_reviewed
UNION ALL
SELECT 'q2_genre_review_ratio',
       'Genre,games_count,avg_review_ratio,median_review_ratio,avg_price,'
           || 'median_price,avg_total_reviews',
       count(*), coalesce(sum(games_count), 0)::BIGINT,
       first(Genre ORDER BY games_count DESC, Genre)
FROM {{mart_genre_reviews}}
