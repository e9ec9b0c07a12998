SELECT ReleaseSeason, count(*) AS games_count
FROM {{games}}
WHERE ReleaseSeason IS NOT NULL
GROUP BY ReleaseSeason
ORDER BY list_position(['Winter', 'Spring', 'Summer', 'Fall'], ReleaseSeason)
