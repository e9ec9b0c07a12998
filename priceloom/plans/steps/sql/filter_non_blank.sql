SELECT row_id, game_name AS Name FROM games_raw WHERE {{normalized game_name}} != ''
