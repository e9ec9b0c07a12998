SELECT row_id, ReleaseDate, ReleaseYear, ReleaseMonth FROM {{typed_rows games_raw}}
