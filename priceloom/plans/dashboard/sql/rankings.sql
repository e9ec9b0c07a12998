-- Every group of the three ranking routes, numbered from the largest.
WITH stored AS MATERIALIZED {{games}},
measured AS (
    SELECT 'by-genre' AS route, unnest(tokens) AS label, ReviewRatio AS value, 1000 AS scale
    FROM stored
    UNION ALL SELECT 'by-publisher', Publisher, ReviewRatio, 1000 FROM stored
    UNION ALL SELECT 'avg-price-by-genre', unnest(tokens), Price, 100 FROM stored
)
SELECT route,
       (row_number() OVER (PARTITION BY route ORDER BY count(*) DESC, label))::INTEGER AS result_no,
       label,
       count(*) AS games_count,
       round_even(avg(value) * scale, 0) / scale AS avg_value,
       round_even(median(value) * scale, 0) / scale AS median_value
FROM measured
WHERE value IS NOT NULL
GROUP BY route, label, scale
