-- The last valid report of each listing and day.
SELECT * FROM daily_sales
WHERE app_id IS NOT NULL AND sale_day IS NOT NULL AND price_cents >= 0 AND units >= 0
QUALIFY row_number() OVER (PARTITION BY app_id, sale_day ORDER BY report_id DESC) = 1
