-- The rows and games of the eight outputs of a refresh from the games in @1.
WITH tagged AS (SELECT *, unnest(known_tokens) AS Genre FROM @1),
     dated_paid AS (SELECT * FROM @1 WHERE Price > 0 AND ReleaseMonth IS NOT NULL)
SELECT 'games_clean' AS output_name, count(*) AS row_count, count(*) AS games FROM @1
UNION ALL SELECT 'q1_pricing_by_season', count(DISTINCT ReleaseSeason), count(*) FROM dated_paid
UNION ALL SELECT 'q1_pricing_by_month', count(DISTINCT ReleaseMonth), count(*) FROM dated_paid
UNION ALL SELECT 'q2_reviews_features', count(*), count(*)
          FROM @1 WHERE Price IS NOT NULL AND well_reviewed
UNION ALL SELECT 'q2_genre_review_ratio', count(DISTINCT Genre), count(*)
          FROM tagged WHERE Price IS NOT NULL AND well_reviewed
UNION ALL SELECT 'q3_market_segments', count(*), count(*) FROM @1 WHERE Price >= 0
UNION ALL SELECT 'q3_free_vs_paid', 1, count(*) FROM @1 WHERE Price >= 0
UNION ALL SELECT 'q3_genre_price_segments', count(DISTINCT Genre), count(*)
          FROM (
              SELECT Genre
              FROM tagged
              WHERE Price >= 0
              QUALIFY count(*) OVER (PARTITION BY Genre) >= 50
          )
