-- The unchecked readings that cannot be true, flagged.
SELECT * REPLACE ('RANGE' AS qc_flag),
    CASE WHEN min_value < 0 THEN 'negative'
        WHEN parameter_dataset IN ('ph', 'buffer_ph') AND min_value > 14 THEN 'ph_above_14'
        WHEN unit_dataset = '%' AND min_value > 100 THEN 'percent_above_100' END AS reason
FROM soil_chemistry
WHERE qc_status = 0 AND isfinite(min_value) AND min_value <> -999 AND reason IS NOT NULL
