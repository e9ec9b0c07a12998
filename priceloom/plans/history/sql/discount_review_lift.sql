WITH intervals AS (
    SELECT app_id,
           Price < regular_price AS discounted,
           (epoch_us(lead(observed_at) OVER feed) - epoch_us(observed_at)) / 86400e6 AS span,
           lead(TotalReviews) OVER feed - TotalReviews AS gain
    FROM {{paid_readings}}
    WHERE positive_number >= 0 AND negative_number >= 0
    WINDOW feed AS (PARTITION BY app_id ORDER BY observed_at, update_id)
)
SELECT app_id,
       sum(if(discounted, span, 0)) AS days_discounted,
       sum(if(discounted, 0, span)) AS days_regular,
       sum(if(discounted, gain, 0))::BIGINT AS gain_discounted,
       sum(if(discounted, 0, gain))::BIGINT AS gain_regular,
       CASE WHEN days_discounted > 0 AND days_regular > 0 AND gain_regular > 0
            THEN (gain_discounted / days_discounted) / (gain_regular / days_regular) END AS lift
FROM intervals
WHERE span IS NOT NULL
GROUP BY app_id
