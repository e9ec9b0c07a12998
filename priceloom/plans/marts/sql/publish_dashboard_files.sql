SELECT unnest([1, 2, 3]) AS run_no, * FROM {{dashboard_lines games_raw}}
UNION ALL SELECT 4, * FROM {{dashboard_lines games_next}}
UNION ALL SELECT 4, * FROM {{dashboard_lines games_raw}}
WHERE NOT EXISTS {{games_of games_next}}
