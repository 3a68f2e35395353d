-- The rows within each counted block, lined up with its parameter names.
-- uses: id_rows, locate_anchors, missing_words
SELECT delivery_id, block_no, row_no,
    CASE WHEN NOT list_contains(words, lab_cell) THEN lab_cell END AS lab_id,
    CASE WHEN list_contains(words, sample_cell) THEN NULL
        WHEN block_no = 1 THEN replace(sample_cell, '_BD', '_CM')
        ELSE sample_cell END AS sample_id,
    list_transform(parameter_names, lambda name, i:
        CASE WHEN NOT list_contains(words, cells[first_col + 1 + i])
            THEN cells[first_col + 1 + i] END) AS result_cells
FROM (SELECT *, (SELECT words FROM missing_words) AS words FROM id_rows)
JOIN locate_anchors USING (delivery_id)
JOIN block_layouts USING (delivery_id, block_no)
WHERE row_no BETWEEN first_row AND last_row
