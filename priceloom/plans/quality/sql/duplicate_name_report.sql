SELECT lost.row_id, lost.Name,
       kept.row_id AS kept_row_id,
       lost.app_id = kept.app_id AS same_app,
       {{columns_that_differ lost kept}} AS differing_columns
FROM {{typed_rows games_raw}} AS lost
JOIN {{games}} AS kept ON kept.Name = lost.Name AND kept.row_id < lost.row_id
