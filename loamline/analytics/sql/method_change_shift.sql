-- The mean over sites of the change in mean logarithm from 2022 on.
-- uses: readings
SELECT parameter_dataset, count(shift) AS n_sites, exp(avg(shift)) AS ratio,
    exp(avg(shift) - 1.96 * stddev_samp(shift) / sqrt(n_sites)) AS ratio_low,
    exp(avg(shift) + 1.96 * stddev_samp(shift) / sqrt(n_sites)) AS ratio_high
FROM (
    SELECT parameter_dataset, avg(ln(reading)) FILTER (year_sampled >= 2022)
        - avg(ln(reading)) FILTER (year_sampled < 2022) AS shift
    FROM readings WHERE reading > 0 AND site_name IS NOT NULL AND parameter_dataset IS NOT NULL
    GROUP BY site_name, parameter_dataset
)
GROUP BY 1 HAVING n_sites >= 2
