-- Each site's statistics and latest value over the distinct master rows.
-- uses: readings
SELECT site_name, parameter_dataset, count(*) AS n_readings, avg(reading) AS mean_value,
    min(reading) AS low, max(reading) AS high, max(start_date) AS latest_date,
    first(reading ORDER BY start_date DESC, reading DESC)
        FILTER (start_date IS NOT NULL) AS latest_value
FROM (SELECT DISTINCT * FROM readings)
WHERE site_name IS NOT NULL AND parameter_dataset IS NOT NULL
GROUP BY 1, 2
