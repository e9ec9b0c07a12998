SELECT * FROM {{profile_of games_raw}}
UNION ALL
SELECT * FROM {{profile_of games_next}}
