-- The median slope and Kendall's S over every two years of a site's series.
-- uses: readings
WITH years AS (
    SELECT site_name, parameter_dataset, year_sampled::BIGINT AS sampled,
        list(reading ORDER BY reading)[(count(*) + 1) // 2] AS middle,
        count(*) OVER (PARTITION BY site_name, parameter_dataset)::INT AS n_years
    FROM readings WHERE year_sampled IS NOT NULL GROUP BY 1, 2, 3
)
SELECT site_name, parameter_dataset, n_years,
    median((b.middle - a.middle) / (b.sampled - a.sampled)) AS slope_per_year,
    sum(sign(b.middle - a.middle))::BIGINT AS kendall_s
FROM years a JOIN years b USING (site_name, parameter_dataset, n_years)
WHERE a.sampled < b.sampled AND n_years >= 4
GROUP BY 1, 2, 3
