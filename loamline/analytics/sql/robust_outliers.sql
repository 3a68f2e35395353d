-- The readings whose modified z-score at their site exceeds 3.5.
-- uses: readings
WITH centred AS (
    SELECT site_name, parameter_dataset, event_name, reading,
        median(reading) OVER series AS site_median
    FROM readings WHERE site_name IS NOT NULL AND parameter_dataset IS NOT NULL
    WINDOW series AS (PARTITION BY site_name, parameter_dataset)
    QUALIFY count(*) OVER series >= 8
), scaled AS (
    SELECT *, median(abs(reading - site_median))
        OVER (PARTITION BY site_name, parameter_dataset) AS mad
    FROM centred
)
SELECT *, 0.6745 * (reading - site_median) / mad AS score
FROM scaled WHERE mad >= 1e-9 AND abs(score) > 3.5
