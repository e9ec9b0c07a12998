SELECT row_id, PositiveReviews, NegativeReviews FROM {{typed_rows games_raw}}
