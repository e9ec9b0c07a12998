-- Every row of @1 with all readings of its listing fields. The struct `clean` holds the 14 clean
-- columns once more, in their order.
WITH texts AS MATERIALIZED (
    SELECT * EXCLUDE (price),
           price AS raw_price,
           replace(
               replace(replace(replace(price, '$', ''), 'Free to Play', '0'), 'Free', '0'), ',', ''
           ) AS bare_price,
           {{normalized bare_price}} AS tidy_price,
           {{normalized positive}} AS tidy_positive,
           {{normalized negative}} AS tidy_negative,
           {{normalized game_name}} AS Name,
           {{normalized release_date}} AS ReleaseDate,
           coalesce(nullif({{normalized estimated_owners}}, ''), 'Unknown') AS EstimatedOwners,
           coalesce(nullif({{normalized genres}}, ''), 'Unknown') AS tidy_genres,
           coalesce(nullif({{normalized publisher}}, ''), 'Unknown') AS tidy_publisher
    FROM @1
), parsed AS MATERIALIZED (
    SELECT * EXCLUDE (genres, publisher),
           tidy_genres AS Genres,
           tidy_publisher AS Publisher,
           {{as_number tidy_price}} AS Price,
           {{as_number tidy_positive}} AS positive_number,
           {{as_number tidy_negative}} AS negative_number,
           {{as_date ReleaseDate}} AS release_day,
           TRY_CAST(string_split(regexp_extract(
               regexp_replace(EstimatedOwners, '[ ,]', '', 'g'), '^\d{1,12}-\d{1,12}$'
           ), '-') AS BIGINT[]) AS owner_bounds
    FROM texts
), derived AS (
    SELECT *,
           coalesce(TRY_CAST(trunc(positive_number) AS BIGINT), 0) AS PositiveReviews,
           coalesce(TRY_CAST(trunc(negative_number) AS BIGINT), 0) AS NegativeReviews,
           coalesce(Price, 0) = 0 AS IsFree,
           year(release_day)::INTEGER AS ReleaseYear,
           month(release_day)::INTEGER AS ReleaseMonth,
           CASE WHEN ReleaseMonth IN (12, 1, 2) THEN 'Winter'
                WHEN ReleaseMonth <= 5 THEN 'Spring'
                WHEN ReleaseMonth <= 8 THEN 'Summer'
                WHEN ReleaseMonth <= 11 THEN 'Fall' END AS ReleaseSeason,
           PositiveReviews + NegativeReviews AS TotalReviews,
           PositiveReviews / nullif(TotalReviews, 0) AS ReviewRatio,
           ReviewRatio BETWEEN 0 AND 1 AND TotalReviews >= 10 AS well_reviewed,
           strftime(release_day, '%b') AS MonthName,
           {{band_of Price}} AS PriceBand,
           CASE WHEN owner_bounds[1] <= owner_bounds[2] THEN owner_bounds[1] END AS owners_low,
           CASE WHEN owner_bounds[1] <= owner_bounds[2] THEN owner_bounds[2] END AS owners_high,
           [trim(piece, ' ') FOR piece IN string_split(Genres, ',') IF trim(piece, ' ') != '']
               AS tokens
    FROM parsed
)
SELECT *,
       [token FOR token IN tokens IF lower(token) != 'unknown'] AS known_tokens,
       struct_pack(
           Name, ReleaseDate, Price, EstimatedOwners, Genres, Publisher, PositiveReviews,
           NegativeReviews, IsFree, ReleaseYear, ReleaseMonth, ReleaseSeason, TotalReviews,
           ReviewRatio
       ) AS clean
FROM derived
