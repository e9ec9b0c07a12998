SELECT PriceBand,
       count(*) AS games_count,
       count(*) FILTER (TotalReviews >= 10) AS reviewed_games,
       avg(TotalReviews) AS avg_total_reviews,
       median(TotalReviews::DOUBLE) AS median_total_reviews,
       sum(PositiveReviews) / nullif(sum(TotalReviews), 0) AS pooled_ratio,
       1000 * sum(TotalReviews) FILTER (owners_high > 0)
           / sum((owners_low + owners_high) / 2) FILTER (owners_high > 0) AS reviews_per_1000_owners
FROM {{games}}
WHERE Price >= 0 AND PositiveReviews >= 0 AND NegativeReviews >= 0
GROUP BY PriceBand
