WITH stored AS MATERIALIZED {{games}}
SELECT output_name,
       if(output_name = 'games_clean' OR output_name LIKE 'q1%', 1, 2) AS published_by_run,
       row_count,
       games
FROM {{output_sizes stored}}
