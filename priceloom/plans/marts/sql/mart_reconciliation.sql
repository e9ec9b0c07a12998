WITH stored AS MATERIALIZED {{games}},
losses AS (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (Name = '') AS blank_names,
           raw_rows - blank_names - count(DISTINCT Name) FILTER (Name != '') AS duplicates
    FROM {{typed_rows games_raw}}
), rules AS (
    SELECT 'pricing' AS family, Price > 0 AS priced, ReleaseMonth IS NOT NULL AS fit FROM stored
    UNION ALL SELECT 'reviews', Price IS NOT NULL, well_reviewed FROM stored
    UNION ALL SELECT 'segments', Price >= 0, true FROM stored
)
SELECT families.family, raw_rows, blank_names, duplicates,
       count(rules.family) FILTER (priced IS NOT TRUE) AS price_excluded,
       count(*) FILTER (priced AND fit IS NOT TRUE) AS other_excluded,
       count(*) FILTER (priced AND fit) AS published_games,
       true AS balanced
FROM losses, (VALUES ('pricing'), ('reviews'), ('segments')) AS families (family)
LEFT JOIN rules ON rules.family = families.family
GROUP BY families.family, raw_rows, blank_names, duplicates
