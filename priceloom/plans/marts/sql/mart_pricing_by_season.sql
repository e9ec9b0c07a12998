SELECT * FROM {{season_prices_of games_raw}}
