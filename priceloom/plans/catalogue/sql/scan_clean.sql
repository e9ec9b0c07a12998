SELECT clean.* FROM {{games}}
