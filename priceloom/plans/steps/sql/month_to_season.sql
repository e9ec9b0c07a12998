SELECT row_id, ReleaseMonth, ReleaseSeason FROM {{typed_rows games_raw}}
