SELECT row_id, ReleaseMonth, MonthName FROM {{typed_rows games_raw}}
