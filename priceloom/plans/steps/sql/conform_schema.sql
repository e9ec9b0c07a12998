SELECT row_id,
       coalesce(game_name, '') AS Name,
       coalesce(release_date, '') AS ReleaseDate,
       coalesce(price, '') AS Price,
       coalesce(estimated_owners, '') AS EstimatedOwners,
       coalesce(genres, '') AS Genres,
       coalesce(publisher, '') AS Publisher,
       coalesce(positive, '') AS PositiveReviews,
       coalesce(negative, '') AS NegativeReviews
FROM games_raw
