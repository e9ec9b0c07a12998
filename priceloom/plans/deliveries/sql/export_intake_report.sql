WITH judged AS (
    SELECT file_id,
           max(CASE WHEN rejected THEN 'conflict'
                    WHEN NOT list_contains(header, 'Name') THEN 'no_name'
                    WHEN shifted THEN 'repaired'
                    ELSE 'ok' END) AS status,
           count(*) AS records_read,
           count(*) FILTER (missing_fields > 0) AS records_padded
    FROM {{judged_records}}
    GROUP BY file_id
), skipped AS (
    SELECT file_id, count(*) AS records_skipped
    FROM {{data_records}} WHERE missing_fields < 0 GROUP BY file_id
), kept AS (
    SELECT file_id, count(*) AS games_kept FROM {{delivered_games}} GROUP BY file_id
)
SELECT file_id,
       coalesce(status, 'empty') AS status,
       coalesce(records_read, 0) AS records_read,
       coalesce(records_padded, 0) AS records_padded,
       coalesce(records_skipped, 0) AS records_skipped,
       coalesce(games_kept, 0) AS games_kept,
       CASE WHEN csv_text IS NOT NULL THEN nullif(
           first_value(file_id) OVER (PARTITION BY csv_text ORDER BY received_at, file_id), file_id
       ) END AS copy_of
FROM export_files
LEFT JOIN judged USING (file_id) LEFT JOIN skipped USING (file_id) LEFT JOIN kept USING (file_id)
