-- The readable records with their file's shift test, and its catalogue names after any repair.
WITH picked AS (
    SELECT *,
           list_has_all(header, ['AppID', 'Name', 'Release date']) AS testable,
           field_values[list_position(header, 'AppID')] AS id_field,
           field_values[list_position(header, 'Name')] AS name_field,
           field_values[list_position(header, 'Release date')] AS date_field,
           {{normalized name_field}} AS tidy_name
    FROM {{data_records}}
    WHERE missing_fields >= 0
), shares AS (
    SELECT *,
           avg(CASE WHEN testable THEN ({{as_date tidy_name}} IS NOT NULL)::DOUBLE END) OVER file
               AS date_share,
           avg(CASE WHEN testable THEN regexp_matches(id_field, '[A-Za-z]')::DOUBLE END) OVER file
               AS letter_share
    FROM picked
    WINDOW file AS (PARTITION BY file_id)
), tested AS (
    SELECT *,
           coalesce(date_share > 0.6::DOUBLE AND letter_share > 0.6::DOUBLE, false) AS shifted,
           CASE WHEN shifted AND NOT list_contains(header, 'Estimated owners')
                THEN list_append(header, 'Estimated owners') ELSE header END AS repaired_header
    FROM shares
), renamed AS (
    SELECT *, [{{catalogue_name title}} FOR title IN repaired_header] AS names FROM tested
)
SELECT *, list_count(names) > list_unique(names) AS rejected FROM renamed
