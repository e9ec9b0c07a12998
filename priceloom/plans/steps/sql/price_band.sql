SELECT row_id, Price, PriceBand FROM {{typed_rows games_raw}}
