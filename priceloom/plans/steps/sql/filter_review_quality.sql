SELECT Name, ReviewRatio, TotalReviews FROM {{games}} WHERE well_reviewed
