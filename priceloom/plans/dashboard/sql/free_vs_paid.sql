SELECT unnest({{free_split}}) FROM {{games}}
