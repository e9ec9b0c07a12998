SELECT Name, genre_no::INTEGER AS genre_no, Genre, lower(Genre) != 'unknown' AS known
FROM (
    SELECT Name, generate_subscripts(tokens, 1) AS genre_no, unnest(tokens) AS Genre FROM {{games}}
)
