SELECT label AS Genre, games_count,
       avg_value AS avg_review_ratio,
       median_value AS median_review_ratio
FROM {{rankings}}
WHERE route = 'by-genre' AND result_no <= 25
