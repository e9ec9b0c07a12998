SELECT row_id, {{as_number price_text}} AS price_number, positive_number, negative_number
FROM (SELECT *, {{normalized raw_price}} AS price_text FROM {{typed_rows games_raw}})
