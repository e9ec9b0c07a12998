WITH RECURSIVE carried AS (
    SELECT Price, greatest(50, count(*) OVER () / 200) AS needed,
           list_distinct(known_tokens) AS basket, []::VARCHAR[] AS members
    FROM {{games}}
    UNION ALL
    SELECT Price, needed, basket, list_append(members, genre) AS grown
    FROM (SELECT *, unnest(basket) AS genre FROM carried)
    WHERE genre > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY grown) >= needed
)
SELECT array_to_string(members, ',') AS genre_set,
       len(members)::INTEGER AS set_size,
       count(*) AS games_count,
       avg(Price) FILTER (Price > 0) AS avg_price_paid
FROM carried
WHERE len(members) > 0
GROUP BY members
