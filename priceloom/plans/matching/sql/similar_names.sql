-- Every pair that near_duplicate_names may report, by comparing all games of a publisher.
WITH titles AS MATERIALIZED (
    SELECT Name, Publisher,
           list_distinct([
               substr(lower(Name), place, 3) FOR place IN range(1, length(lower(Name)) - 1)
           ])
               AS trigrams
    FROM {{games}} WHERE Publisher != 'Unknown' AND length(lower(Name)) >= 3
)
SELECT a.Name AS name_a, b.Name AS name_b, a.Publisher,
       len(list_intersect(a.trigrams, b.trigrams)) / list_unique(a.trigrams || b.trigrams)
           AS similarity
FROM titles AS a JOIN titles AS b ON a.Publisher = b.Publisher AND a.Name < b.Name
WHERE similarity >= 0.8::DOUBLE
