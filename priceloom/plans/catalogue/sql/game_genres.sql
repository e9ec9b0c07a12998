-- A row for each game and different known genre.
SELECT *, unnest(list_distinct(known_tokens)) AS Genre FROM {{games}}
