WITH stored AS MATERIALIZED {{delivered_games}}
SELECT * FROM {{output_sizes stored}}
