SELECT file_id, record_no, id_field AS Name, name_field AS ReleaseDate,
       date_field AS EstimatedOwners
FROM {{judged_records}}
WHERE shifted AND NOT rejected
