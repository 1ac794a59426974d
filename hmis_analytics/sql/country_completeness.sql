SELECT * FROM by_country
