SELECT * FROM city_top
