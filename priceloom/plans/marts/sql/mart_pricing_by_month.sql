SELECT ReleaseMonth, count(*) AS releases_count, unnest({{price_summary}}), MonthName
FROM {{games}}
WHERE Price > 0 AND ReleaseMonth IS NOT NULL
GROUP BY ReleaseMonth, MonthName
