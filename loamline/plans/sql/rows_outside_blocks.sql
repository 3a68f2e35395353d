-- The rows with a lab ID that no block of their sheet holds.
-- uses: id_rows, block_lines
SELECT delivery_id, row_no, lab_cell AS lab_id, sample_cell AS sample_id,
    list_count(cells[first_col + 2:])::INT AS n_cells
FROM id_rows ANTI JOIN block_lines USING (delivery_id, row_no)
WHERE regexp_full_match(lab_cell, '[Rr][0-9]+|[0-9]{4}[Ss][0-9]+')
    AND delivery_id IN (SELECT delivery_id FROM block_lines)
