SELECT {{normalized game_name}} AS Name, min(row_id) AS row_id
FROM games_raw
WHERE Name != ''
GROUP BY Name
