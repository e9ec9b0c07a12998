SELECT app_id,
       seen.observed_at::DATE AS observed_day,
       listing.Name,
       listing.Price AS catalog_price,
       min(seen.observed_at) AS first_seen_at,
       min(seen.Price) AS lowest_price,
       count(*) AS readings
FROM {{updates}} AS seen JOIN {{clean_games_by_app_id}} AS listing USING (app_id)
WHERE NOT seen.delisted AND listing.Price > 0 AND seen.Price BETWEEN 0 AND listing.Price / 2
GROUP BY ALL
