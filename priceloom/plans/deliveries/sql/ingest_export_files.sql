SELECT file_id, record_no, clean.* FROM {{delivered_games}}
