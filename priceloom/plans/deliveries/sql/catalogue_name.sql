-- The catalogue column that the header @1 stands for, if any.
CASE WHEN @1 = 'Name' THEN 'Name'
     WHEN @1 IN ('ReleaseDate', 'Release date', 'release_date') THEN 'ReleaseDate'
     WHEN @1 IN ('EstimatedOwners', 'Estimated owners', 'Estimated Owners', 'owners', 'Owners')
         THEN 'EstimatedOwners'
     WHEN @1 IN ('Price', 'price') THEN 'Price'
     WHEN @1 IN ('Genres', 'genres') THEN 'Genres'
     WHEN @1 IN ('Publisher', 'publisher') THEN 'Publisher'
     WHEN @1 IN ('PositiveReviews', 'Positive', 'positive', 'Positive reviews')
         THEN 'PositiveReviews'
     WHEN @1 IN ('NegativeReviews', 'Negative', 'negative', 'Negative reviews')
         THEN 'NegativeReviews'
END
