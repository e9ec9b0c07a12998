SELECT app_id,
       count(*) OVER (PARTITION BY app_id) AS updates,
       observed_at AS last_observed_at,
       delisted, shown.Name, shown.Price, shown.TotalReviews,
       min(shown.Price) FILTER (shown.Price > 0) OVER (PARTITION BY app_id) AS lowest_paid_price
FROM (SELECT *, CASE WHEN NOT delisted THEN clean END AS shown FROM {{updates}})
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY observed_at DESC, update_id DESC) = 1
