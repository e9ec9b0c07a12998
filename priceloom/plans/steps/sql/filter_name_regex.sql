SELECT row_id, Name FROM {{games}} WHERE regexp_matches(Name, 'dark|quest', 'i')
