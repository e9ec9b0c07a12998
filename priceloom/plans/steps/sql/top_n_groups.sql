SELECT * FROM {{sort_by_count}} ORDER BY games_count DESC, Publisher LIMIT 25
