SELECT Publisher, count(*) AS games_count
FROM {{games}}
GROUP BY Publisher
ORDER BY games_count DESC, Publisher
