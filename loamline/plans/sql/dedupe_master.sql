-- Each distinct master row with its number of copies.
SELECT *, count(*) AS n_copies FROM soil_chemistry GROUP BY ALL
