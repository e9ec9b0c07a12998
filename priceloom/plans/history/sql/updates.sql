-- Each update with a listing and a time, once and typed, with its timestamps in UTC.
WITH placeable AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(observed_at)) AS observed_at,
        make_timestamp(epoch_us(received_at)) AS received_at,
        coalesce(delisted, false) AS delisted
    )
    FROM listing_updates
    WHERE app_id IS NOT NULL AND observed_at IS NOT NULL
)
SELECT * FROM {{typed_rows placeable}}
