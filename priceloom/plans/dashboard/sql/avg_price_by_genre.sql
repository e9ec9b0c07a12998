SELECT label AS Genre, games_count, avg_value AS avg_price, median_value AS median_price
FROM {{rankings}}
WHERE route = 'avg-price-by-genre' AND result_no <= 25
