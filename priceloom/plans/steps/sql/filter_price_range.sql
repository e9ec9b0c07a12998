SELECT Name, Price FROM {{games}} WHERE Price > 0 AND Price <= 19.99
