SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY row_id))::INTEGER AS result_no,
       Name, Price, ReviewRatio
FROM saved_requests, {{games}}
WHERE CASE route
    WHEN 'games' THEN (max_price IS NULL OR (Price <= max_price AND NOT isnan(max_price)))
                      AND TRY(regexp_matches(Name, coalesce(name_contains, ''), 'i'))
    WHEN 'price-vs-ratio' THEN Price IS NOT NULL AND ReviewRatio IS NOT NULL
END
QUALIFY result_no <= CASE route
    WHEN 'games' THEN least(greatest(coalesce(row_limit, 50), 1), 500)
    ELSE least(greatest(coalesce(row_limit, 2000), 100), 20000)
END
