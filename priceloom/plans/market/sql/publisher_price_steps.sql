SELECT Name, Publisher, release_day, Price,
       row_number() OVER releases AS release_no,
       lag(Price) OVER releases AS previous_price,
       (release_day - lag(release_day) OVER releases)::INTEGER AS days_since_previous,
       avg(Price) OVER (releases ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS earlier_avg_price
FROM {{games}}
WHERE Price > 0 AND release_day IS NOT NULL AND Publisher != 'Unknown'
WINDOW releases AS (PARTITION BY Publisher ORDER BY release_day, row_id)
