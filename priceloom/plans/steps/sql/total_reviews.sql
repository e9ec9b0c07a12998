SELECT row_id, PositiveReviews, NegativeReviews, TotalReviews FROM {{typed_rows games_raw}}
