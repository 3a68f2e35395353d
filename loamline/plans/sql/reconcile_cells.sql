-- The outcomes of the cells in each block column.
-- uses: block_lines, layout_columns, clean_values
SELECT delivery_id, block_no, column_no, n.parameter_raw, count(*) AS n_lines,
    count(*) FILTER (outcome IS NULL) AS n_empty,
    count(*) FILTER (outcome = 'no_data') AS n_no_data,
    count(*) FILTER (outcome = 'rejected') AS n_rejected,
    count(*) FILTER (outcome = 'accepted') AS n_accepted,
    count(*) FILTER (non_detect) AS n_non_detects
FROM block_lines JOIN layout_columns n USING (delivery_id, block_no)
LEFT JOIN clean_values USING (delivery_id, block_no, row_no, column_no)
GROUP BY ALL
