SELECT Genre,
       count(*) AS games_count,
       count(*) FILTER (IsFree) AS free_games,
       round_even(free_games / games_count * 100 * 100, 0) / 100 AS free_pct,
       round_even((100 - free_pct) * 100, 0) / 100 AS paid_pct,
       round_even(avg(Price) FILTER (Price > 0) * 100, 0) / 100 AS avg_price_paid,
       round_even(median(Price) FILTER (Price > 0) * 100, 0) / 100 AS median_price_paid,
       nullif(count(*) FILTER (Price > 0), 0) AS paid_games,
       round_even(count(*) FILTER (Price >= 30) / paid_games * 100 * 100, 0) / 100
           AS pct_premium_paid
FROM {{genre_occurrences}}
WHERE Price >= 0
GROUP BY Genre
HAVING count(*) >= 50
