SELECT file_id,
       count(record_no) AS records,
       max(date_share) AS date_share,
       max(letter_share) AS letter_share,
       coalesce(bool_or(shifted), false) AS shifted
FROM export_files LEFT JOIN {{judged_records}} USING (file_id)
GROUP BY file_id
