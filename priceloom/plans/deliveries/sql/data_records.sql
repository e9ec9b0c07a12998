-- Every data record beside its header. missing_fields is negative for an over-long record.
WITH all_records AS MATERIALIZED {{csv_records}},
layouts AS (
    SELECT head.file_id,
           [{{trimmed title}} FOR title IN head.fields] AS header,
           greatest(len(opening.fields) - len(head.fields), 0) AS surplus
    FROM all_records AS head
    JOIN all_records AS opening ON opening.file_id = head.file_id AND opening.record_no = 1
    WHERE head.record_no = 0
)
SELECT file_id, received_at, record_no, header,
       len(header) + surplus - len(fields) AS missing_fields,
       [coalesce(fields[surplus + place], '') FOR place IN range(1, len(header) + 1)]
           AS field_values
FROM all_records JOIN layouts USING (file_id)
WHERE record_no > 0
