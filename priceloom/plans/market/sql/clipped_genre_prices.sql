WITH RECURSIVE steps AS (
    SELECT Genre, count(*) AS games_count, 0 AS rounds, list(Price) AS prices
    FROM {{game_genres}} WHERE Price > 0 GROUP BY Genre
    UNION ALL
    SELECT Genre, games_count, rounds + 1, kept
    FROM (
        SELECT *, [price FOR price IN prices IF abs(ln(price) - centre) <= reach] AS kept
        FROM (
            SELECT *, list_avg(logs) AS centre, 3 * list_stddev_pop(logs) + 1e-6 AS reach
            FROM (SELECT *, [ln(price) FOR price IN prices] AS logs FROM steps)
        )
    )
    WHERE len(kept) < len(prices)
)
SELECT Genre, games_count, len(prices) AS kept_games, rounds,
       list_avg(prices) AS avg_price, list_min(prices) AS min_price, list_max(prices) AS max_price
FROM steps
QUALIFY rounds = max(rounds) OVER (PARTITION BY Genre)
