WITH days AS {{sales_days}},
listings AS (
    SELECT app_id, list_distinct(known_tokens) AS known, IF(Price >= 0, PriceBand, NULL) AS band
    FROM (
        SELECT 1 AS preference, * FROM {{typed_rows games_next}}
        UNION ALL BY NAME SELECT 2 AS preference, * FROM {{typed_rows games_raw}}
    )
    WHERE Name != ''
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY preference, row_id) = 1
),
regular AS (
    SELECT app_id, price_cents AS regular_cents FROM days GROUP BY app_id, price_cents
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY count(*) DESC, price_cents DESC) = 1
),
shares AS (
    SELECT *,
           unnest(IF(len(known) > 0, known, ['Unknown'])) AS Genre,
           units / greatest(len(known), 1) AS sold,
           units / greatest(len(known), 1) * price_cents / 100 AS earned
    FROM days JOIN regular USING (app_id) LEFT JOIN listings USING (app_id)
)
SELECT date_trunc('month', sale_day)::DATE AS month_start,
       Genre,
       coalesce(band, 'Unknown') AS PriceBand,
       count(DISTINCT app_id) AS listings,
       sum(sold) AS units,
       sum(earned) AS revenue,
       sum(IF(price_cents < regular_cents, earned, 0)) / nullif(sum(earned), 0) * 100
           AS discounted_pct
FROM shares
GROUP BY ALL
