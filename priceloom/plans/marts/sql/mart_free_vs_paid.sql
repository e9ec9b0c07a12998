SELECT unnest({{free_split}}) FROM {{games}} WHERE Price >= 0
