SELECT * FROM {{clean_games}} ORDER BY row_id LIMIT 2000
