SELECT CASE WHEN was.Price < 0 THEN 'Unknown' ELSE coalesce(was.PriceBand, 'Absent') END
           AS from_band,
       CASE WHEN now.Price < 0 THEN 'Unknown' ELSE coalesce(now.PriceBand, 'Absent') END AS to_band,
       count(*) AS games_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_band) * 100 AS share_pct,
       geomean(CASE WHEN was.Price > 0 AND now.Price > 0 THEN now.Price / was.Price END)
           AS price_ratio
FROM {{games}} AS was FULL JOIN {{games_of games_next}} AS now ON was.Name = now.Name
GROUP BY from_band, to_band
