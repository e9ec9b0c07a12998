SELECT Name, Price, ReviewRatio, Genres, Publisher FROM {{games}}
