SELECT row_id, Price, IsFree FROM {{typed_rows games_raw}}
