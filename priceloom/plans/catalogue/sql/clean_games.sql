SELECT row_id, clean.* FROM {{games}}
