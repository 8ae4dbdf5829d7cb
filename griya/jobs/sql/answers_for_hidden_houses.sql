-- reading partly_hidden_houses as city_houses
SELECT * FROM imputed_values
