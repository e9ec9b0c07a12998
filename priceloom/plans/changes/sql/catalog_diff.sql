SELECT coalesce(was.Name, now.Name) AS Name,
       CASE WHEN was.Name IS NULL THEN 'added'
            WHEN now.Name IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN was.Name = now.Name THEN {{columns_that_differ was now}} END AS changed_columns,
       was.Price AS old_price,
       now.Price AS new_price
FROM {{games}} AS was FULL JOIN {{games_of games_next}} AS now ON was.Name = now.Name
WHERE changed_columns IS DISTINCT FROM ''
