WITH sliced AS (
    SELECT coalesce(ReleaseYear::VARCHAR, 'Unknown') AS in_year,
           coalesce(ReleaseSeason, 'Unknown') AS in_season,
           PriceBand AS in_band, Publisher, Price
    FROM {{games}} WHERE Price >= 0
)
SELECT coalesce(in_year, 'All') AS release_year,
       coalesce(in_season, 'All') AS ReleaseSeason,
       coalesce(in_band, 'All') AS PriceBand,
       count(*) AS games_count,
       count(DISTINCT nullif(Publisher, 'Unknown')) AS publishers,
       avg(Price) AS avg_price,
       median(Price) AS median_price
FROM sliced
GROUP BY CUBE (in_year, in_season, in_band)
HAVING count(*) > 0
