SELECT ReleaseMonth, count(*) AS games_count, unnest({{price_summary}})
FROM {{games}}
WHERE Price IS NOT NULL AND ReleaseMonth IS NOT NULL
GROUP BY ReleaseMonth
