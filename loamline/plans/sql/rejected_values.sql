-- The rejected cells of passing deliveries, apart from non-detects that can be loaded.
-- uses: clean_values, gate_summary
SELECT delivery_id, lab_name, file_name, row_no, first_col + 1 + column_no AS col_no, lab_id,
    parameter_raw, raw_value, 'non_numeric_value' AS reason
FROM clean_values JOIN deliveries USING (delivery_id)
WHERE outcome = 'rejected' AND NOT (non_detect AND profile = 'hand_metadata')
    AND delivery_id IN (SELECT delivery_id FROM gate_summary WHERE passes)
