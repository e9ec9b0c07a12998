SELECT file_id, record_no, game_name AS Name, release_date AS ReleaseDate, price AS Price,
       estimated_owners AS EstimatedOwners, genres AS Genres, publisher AS Publisher,
       positive AS PositiveReviews, negative AS NegativeReviews
FROM {{conformed_records}}
