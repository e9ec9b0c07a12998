SELECT coalesce(raw_price, '') AS price_text, count(*) AS row_count, Price, IsFree, PriceBand
FROM {{typed_rows games_raw}}
GROUP BY ALL
