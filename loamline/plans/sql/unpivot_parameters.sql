-- One row per reported value.
-- uses: block_lines, layout_columns
SELECT delivery_id, block_no, row_no, column_no, lab_id, sample_id, parameter_raw,
    result_cells[column_no] AS raw_value
FROM block_lines JOIN layout_columns USING (delivery_id, block_no)
WHERE raw_value IS NOT NULL
