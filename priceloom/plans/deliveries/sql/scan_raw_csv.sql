SELECT file_id, record_no, field_values FROM {{data_records}} WHERE missing_fields >= 0
