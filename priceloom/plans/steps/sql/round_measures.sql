SELECT Name, Price, ReviewRatio,
       round_even(Price * 100, 0) / 100 AS shown_price,
       round_even(ReviewRatio * 10000, 0) / 10000 AS shown_ratio
FROM {{games}}
