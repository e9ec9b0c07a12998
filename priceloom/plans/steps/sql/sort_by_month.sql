SELECT ReleaseMonth, count(*) AS games_count
FROM {{games}}
WHERE ReleaseMonth IS NOT NULL
GROUP BY ReleaseMonth
ORDER BY ReleaseMonth
