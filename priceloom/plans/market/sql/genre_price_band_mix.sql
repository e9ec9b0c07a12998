SELECT Genre,
       band AS PriceBand,
       count(*) FILTER (game.PriceBand = band) AS games_count,
       games_count / count(*) * 100 AS share_pct
FROM {{genre_occurrences}} AS game,
     (VALUES ('Free'), ('Cheap (<$10)'), ('Mid ($10-$29.99)'), ('Premium ($30+)')) AS bands (band)
WHERE Price >= 0
GROUP BY Genre, band
HAVING count(*) >= 50
