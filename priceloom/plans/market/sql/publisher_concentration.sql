WITH holdings AS (
    SELECT Genre, Publisher, sum(TotalReviews) AS reviews
    FROM {{game_genres}} WHERE TotalReviews > 0 AND Publisher != 'Unknown'
    GROUP BY Genre, Publisher
), placed AS (
    SELECT *,
           row_number() OVER largest_first AS place,
           sum(reviews) OVER largest_first AS held,
           sum(reviews) OVER (PARTITION BY Genre) AS genre_reviews,
           reviews / genre_reviews AS portion
    FROM holdings
    WINDOW largest_first AS (PARTITION BY Genre ORDER BY reviews DESC, Publisher)
)
SELECT Genre,
       count(*) AS publishers,
       arg_min(Publisher, place) AS top_publisher,
       max(portion) AS top_share,
       sum(portion) FILTER (place <= 4) AS top4_share,
       sum(portion * portion) AS hhi,
       min(place) FILTER (2 * held >= genre_reviews) AS publishers_for_half
FROM placed
GROUP BY Genre
