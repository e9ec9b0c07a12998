SELECT Name, round_even(Price * 100, 0) / 100 AS Price, IsFree, Genres, PriceBand
FROM {{games}} AS game
WHERE game.Price >= 0
