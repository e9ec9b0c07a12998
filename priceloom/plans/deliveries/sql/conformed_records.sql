-- The accepted records, repaired, under the field names of a raw export.
SELECT file_id, received_at, record_no,
       coalesce(if(shifted, id_field, name_field), '') AS game_name,
       coalesce(if(shifted, name_field, field_values[list_position(names, 'ReleaseDate')]), '')
           AS release_date,
       coalesce(field_values[list_position(names, 'Price')], '') AS price,
       coalesce(if(shifted, date_field, field_values[list_position(names, 'EstimatedOwners')]), '')
           AS estimated_owners,
       coalesce(field_values[list_position(names, 'Genres')], '') AS genres,
       coalesce(field_values[list_position(names, 'Publisher')], '') AS publisher,
       coalesce(field_values[list_position(names, 'PositiveReviews')], '') AS positive,
       coalesce(field_values[list_position(names, 'NegativeReviews')], '') AS negative
FROM {{judged_records}}
WHERE NOT rejected
