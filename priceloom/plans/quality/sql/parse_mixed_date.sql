SELECT row_id, release_day, ReleaseYear, ReleaseMonth, MonthName, ReleaseSeason
FROM {{typed_rows games_raw}}
