-- A row for each game and known genre token, repeats included.
SELECT *, unnest(known_tokens) AS Genre FROM {{games}}
