SELECT Name, Genre FROM {{genre_occurrences}}
