-- The names of the compared columns in which the rows @1 and @2 differ.
concat_ws(
    ',',
    CASE WHEN @1.ReleaseDate != @2.ReleaseDate THEN 'ReleaseDate' END,
    CASE WHEN @1.Price IS DISTINCT FROM @2.Price THEN 'Price' END,
    CASE WHEN @1.EstimatedOwners != @2.EstimatedOwners THEN 'EstimatedOwners' END,
    CASE WHEN @1.Genres != @2.Genres THEN 'Genres' END,
    CASE WHEN @1.Publisher != @2.Publisher THEN 'Publisher' END,
    CASE WHEN @1.PositiveReviews != @2.PositiveReviews THEN 'PositiveReviews' END,
    CASE WHEN @1.NegativeReviews != @2.NegativeReviews THEN 'NegativeReviews' END
)
