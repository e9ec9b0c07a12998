SELECT label AS Publisher, games_count,
       avg_value AS avg_review_ratio,
       median_value AS median_review_ratio
FROM {{rankings}}
WHERE route = 'by-publisher' AND result_no <= 25
