SELECT update_id, app_id, observed_at, delisted,
       received_at > observed_at + INTERVAL 72 HOUR AS late,
       shown.Name, shown.Price, shown.Genres, shown.Publisher, shown.TotalReviews, shown.ReviewRatio
FROM (SELECT *, CASE WHEN NOT delisted THEN clean END AS shown FROM {{updates}})
WHERE delisted OR shown.Name != ''
