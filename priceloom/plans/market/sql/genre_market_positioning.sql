WITH rated AS MATERIALIZED (SELECT * FROM {{games}} WHERE Price >= 0 AND well_reviewed)
SELECT Genre,
       count(*) AS games_count,
       median(Price) AS median_price,
       avg(TotalReviews::DOUBLE) AS avg_total_reviews,
       median(Price) / (SELECT nullif(median(Price), 0) FROM rated) AS price_index,
       avg(TotalReviews) / (SELECT avg(TotalReviews) FROM rated) AS attention_index,
       avg(ReviewRatio) / (SELECT nullif(avg(ReviewRatio), 0) FROM rated) AS approval_index,
       (rank() OVER (ORDER BY avg(TotalReviews::DOUBLE) DESC))::INTEGER AS attention_rank
FROM (SELECT *, unnest(known_tokens) AS Genre FROM rated)
GROUP BY Genre
HAVING count(*) >= 50
