SELECT Name, Price, ReviewRatio FROM {{games}} WHERE Price IS NOT NULL AND ReviewRatio IS NOT NULL
