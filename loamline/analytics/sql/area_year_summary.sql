-- Each parameter by area and year, by area, and overall.
-- uses: readings
SELECT ['area_year', 'area', 'total'][1 + grouping(area) + grouping(year_sampled)] AS level,
    parameter_dataset, area, year_sampled, count(*) AS n_readings,
    count(DISTINCT site_name) AS n_sites, avg(reading) AS mean_value,
    median(reading) AS median_value, min(reading) AS low, max(reading) AS high
FROM (SELECT *, left(site_name, 4) AS area FROM readings)
WHERE site_name IS NOT NULL AND year_sampled IS NOT NULL AND parameter_dataset IS NOT NULL
GROUP BY parameter_dataset, ROLLUP (area, year_sampled)
