SELECT row_id, EstimatedOwners, Genres, Publisher FROM {{typed_rows games_raw}}
