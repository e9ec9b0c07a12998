SELECT row_id, PositiveReviews, TotalReviews, ReviewRatio FROM {{typed_rows games_raw}}
