-- The season mart of the export @1.
SELECT ReleaseSeason, count(*) AS releases_count, unnest({{price_summary}})
FROM {{games_of @1}}
WHERE Price > 0 AND ReleaseMonth IS NOT NULL
GROUP BY ReleaseSeason
