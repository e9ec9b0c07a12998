-- The column profile of the export @1.
WITH checked AS MATERIALIZED (
    SELECT typed.*, source.genres AS raw_genres, source.publisher AS raw_publisher
    FROM {{typed_rows @1}} AS typed JOIN @1 AS source USING (row_id)
), cells AS (
    SELECT 'game_name' AS column_name, game_name AS value, true AS readable FROM checked
    UNION ALL SELECT 'release_date', release_date, release_day IS NOT NULL FROM checked
    UNION ALL SELECT 'estimated_owners', estimated_owners, owners_low IS NOT NULL FROM checked
    UNION ALL SELECT 'price', raw_price, Price IS NOT NULL FROM checked
    UNION ALL SELECT 'genres', raw_genres, true FROM checked
    UNION ALL SELECT 'publisher', raw_publisher, true FROM checked
    UNION ALL SELECT 'positive', positive, positive_number IS NOT NULL FROM checked
    UNION ALL SELECT 'negative', negative, negative_number IS NOT NULL FROM checked
), profiled (column_name) AS (
    VALUES ('game_name'), ('release_date'), ('estimated_owners'), ('price'), ('genres'),
           ('publisher'), ('positive'), ('negative')
)
SELECT '@1' AS table_name,
       column_name,
       count(text) AS row_count,
       count(text) - count(value) AS null_values,
       count(value) FILTER (text = '') AS blank_values,
       count(*) FILTER (text != '' AND text != value) AS untidy_values,
       count(DISTINCT text) FILTER (text != '') AS distinct_values,
       coalesce(max(length(value)) FILTER (text != ''), 0)::INTEGER AS max_length,
       count(*) FILTER (text != '' AND NOT readable) AS unreadable_values
FROM profiled LEFT JOIN (SELECT *, {{normalized value}} AS text FROM cells) USING (column_name)
GROUP BY column_name
