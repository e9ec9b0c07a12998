SELECT * FROM {{games_of games_raw}}
