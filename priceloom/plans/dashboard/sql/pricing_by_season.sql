SELECT ReleaseSeason, count(*) AS games_count, unnest({{price_summary}})
FROM {{games}}
WHERE Price IS NOT NULL AND ReleaseSeason IS NOT NULL
GROUP BY ReleaseSeason
