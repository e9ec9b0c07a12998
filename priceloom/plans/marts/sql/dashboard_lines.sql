-- The lines of the three dashboard files of the export @1; none if it has no games.
WITH games AS {{games_of @1}},
releases AS (SELECT * FROM games WHERE Price > 0 AND ReleaseMonth IS NOT NULL)
SELECT 'q1_pricing_by_season.csv' AS file_name,
       row_number() OVER (
           ORDER BY list_position(['Winter', 'Spring', 'Summer', 'Fall'], ReleaseSeason)
       )::INTEGER AS line_no,
       ReleaseSeason AS period,
       count(*) AS games,
       {{price_summary}}.median_price AS median_price,
       NULL::DOUBLE AS free_pct
FROM releases GROUP BY ReleaseSeason
UNION ALL
SELECT 'q1_pricing_by_month.csv', row_number() OVER (ORDER BY ReleaseMonth)::INTEGER, MonthName,
       count(*), {{price_summary}}.median_price, NULL
FROM releases GROUP BY ReleaseMonth, MonthName
UNION ALL
SELECT 'q3_free_vs_paid.csv', 1, 'all', count(*), NULL, {{free_split}}.free_pct
FROM games WHERE Price >= 0 HAVING EXISTS (FROM games)
