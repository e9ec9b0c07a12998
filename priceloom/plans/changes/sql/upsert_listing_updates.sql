WITH winners AS MATERIALIZED (
    SELECT * FROM {{updates}}
    WHERE delisted OR Name != ''
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY observed_at DESC, update_id DESC) = 1
)
SELECT app_id, update_id, clean.* FROM winners WHERE NOT delisted
UNION ALL BY NAME
SELECT * EXCLUDE (row_id) FROM {{clean_games_by_app_id}} ANTI JOIN winners USING (app_id)
