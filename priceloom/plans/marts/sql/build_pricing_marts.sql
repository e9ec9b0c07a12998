SELECT paid_only, mart,
       if(mart = 'q1_pricing_by_season', ReleaseSeason, MonthName) AS period,
       count(*) AS releases_count,
       unnest({{price_summary}})
FROM {{games}},
     (VALUES (true), (false)) AS modes (paid_only),
     (VALUES ('q1_pricing_by_season'), ('q1_pricing_by_month')) AS marts (mart)
WHERE ReleaseMonth IS NOT NULL AND (Price > 0 OR (Price = 0 AND NOT paid_only))
GROUP BY paid_only, mart, period
