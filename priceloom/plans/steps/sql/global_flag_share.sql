SELECT unnest({{free_split}}) FROM {{typed_rows games_raw}}
