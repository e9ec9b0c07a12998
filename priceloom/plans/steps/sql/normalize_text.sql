SELECT row_id,
       {{normalized game_name}} AS Name,
       {{normalized release_date}} AS ReleaseDate,
       {{normalized estimated_owners}} AS EstimatedOwners,
       {{normalized genres}} AS Genres,
       {{normalized publisher}} AS Publisher
FROM games_raw
