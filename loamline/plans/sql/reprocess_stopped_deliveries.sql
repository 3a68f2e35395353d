-- The rows of the stopped deliveries that pass with more definitions and all typed-in metadata.
-- uses: gate_summary, clean_values, apply_overrides
WITH extended AS (
    SELECT * FROM crosswalk
    UNION ALL
    SELECT * FROM crosswalk_additions ANTI JOIN crosswalk USING (parameter_native)
    WHERE parameter_native IS NOT NULL
), repaired AS (
    SELECT delivery_id FROM gate_summary WHERE NOT passes AND n_layout = 0
    EXCEPT
    SELECT delivery_id FROM apply_overrides JOIN deliveries USING (delivery_id)
    WHERE event_name = 'TBD' AND profile <> 'hand_metadata'
    EXCEPT
    SELECT delivery_id FROM clean_values ANTI JOIN extended ON parameter_native = parameter_raw
    EXCEPT
    SELECT delivery_id FROM clean_values LEFT JOIN apply_overrides USING (delivery_id, sample_id)
    WHERE event_name IS NULL
)
SELECT delivery_id, block_no, row_no, site_name, protocol, event_name, start_date,
    year(start_date)::INT AS year_sampled, parameter_raw, unit_native AS unit_raw,
    parameter_dataset, unit_dataset, 0 AS qc_status, '' AS qc_flag, '' AS qc_notes,
    'Null' AS data_flag, 1 AS sample_count, -999::DOUBLE AS st_dev, -999::DOUBLE AS st_err,
    value_text, numeric_value AS min_value, numeric_value AS max_value
FROM clean_values
JOIN repaired USING (delivery_id)
JOIN apply_overrides USING (delivery_id, sample_id)
JOIN extended ON parameter_native = parameter_raw
WHERE outcome = 'accepted'
