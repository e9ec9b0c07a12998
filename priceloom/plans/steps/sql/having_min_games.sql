SELECT * FROM {{group_size}} WHERE games_count >= 50
