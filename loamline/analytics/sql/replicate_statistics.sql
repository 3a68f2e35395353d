-- The statistics of each visit's replicates.
-- uses: readings
SELECT event_name, parameter_dataset, unit_dataset, count(*) AS sample_count,
    avg(reading) AS mean_value, coalesce(stddev_samp(reading), -999) AS st_dev,
    coalesce(stddev_samp(reading) / sqrt(count(*)), -999) AS st_err,
    min(reading) AS min_value, max(reading) AS max_value
FROM readings WHERE event_name <> 'TBD' AND parameter_dataset IS NOT NULL
GROUP BY 1, 2, 3
