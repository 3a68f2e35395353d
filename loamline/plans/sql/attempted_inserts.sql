-- Each value of a passing delivery, per metadata row and definition, as a master row.
-- uses: clean_values, load_metadata, gate_summary
SELECT delivery_id, block_no, row_no, site_name, protocol, event_name, start_date,
    year(start_date)::INT AS year_sampled, parameter_raw, unit_native AS unit_raw,
    parameter_dataset, unit_dataset, 0 AS qc_status, '' AS qc_flag, '' AS qc_notes,
    'Null' AS data_flag, 1 AS sample_count, -999::DOUBLE AS st_dev, -999::DOUBLE AS st_err,
    value_text, numeric_value AS min_value, numeric_value AS max_value,
    {profile: profile, outcome: outcome, raw_value: raw_value} AS cell
FROM clean_values
JOIN load_metadata USING (delivery_id, sample_id)
JOIN crosswalk ON parameter_native = parameter_raw
WHERE outcome <> 'no_data' AND delivery_id IN (SELECT delivery_id FROM gate_summary WHERE passes)
