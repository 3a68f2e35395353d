-- Each visit's related results beside what they should come to.
-- uses: readings
WITH means AS (
    PIVOT (SELECT * FROM readings WHERE event_name <> 'TBD') ON parameter_dataset IN (
        'sand', 'silt', 'clay', 'base_saturation', 'k_saturation', 'ca_saturation',
        'mg_saturation', 'na_saturation', 'c_n_ratio', 'total_carbon', 'total_nitrogen')
    USING avg(reading) GROUP BY event_name
)
SELECT *, abs(reported - expected) <= 0.05 * abs(expected) + 1e-9 AS agrees
FROM (
    SELECT event_name, 'particle_sum' AS check_name, sand + silt + clay AS reported,
        100::DOUBLE AS expected
    FROM means
    UNION ALL
    SELECT event_name, 'base_saturation', base_saturation,
        k_saturation + ca_saturation + mg_saturation + na_saturation
    FROM means
    UNION ALL
    SELECT event_name, 'c_n_ratio', c_n_ratio, total_carbon / total_nitrogen
    FROM means WHERE total_nitrogen > 1e-9
)
WHERE reported IS NOT NULL AND expected IS NOT NULL
