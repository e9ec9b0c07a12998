WITH listed AS (SELECT DISTINCT * FROM listing_updates WHERE delisted IS NOT TRUE),
claims AS (
    SELECT coalesce(free_flag, '') AS flag_text,
           lower({{normalized free_flag}}) IN ('true', '1', 'yes') AS flag,
           Price
    FROM {{typed_rows listed}}
)
SELECT flag_text, flag,
       count(*) AS updates,
       count(*) FILTER (Price >= 0) AS priced,
       count(*) FILTER (Price >= 0 AND flag != (Price = 0)) AS contradictions
FROM claims
GROUP BY ALL
