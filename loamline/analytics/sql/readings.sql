-- The master rows that hold a measured number.
SELECT *, min_value AS reading FROM soil_chemistry WHERE isfinite(min_value) AND min_value <> -999
