-- The rows in a range of lab IDs, split where the first ID comes again.
-- uses: id_rows, missing_words
WITH members AS (
    SELECT r.*, (SELECT words FROM missing_words) AS words,
        least(2, count(*) FILTER (lab_cell = anchor)
            OVER (PARTITION BY delivery_id ORDER BY row_no))::INT AS block_no
    FROM id_rows r JOIN block_layouts l USING (delivery_id)
    WHERE profile = 'id_range' AND l.block_no = 1 AND row_no > 1
        AND delivery_id IN (SELECT delivery_id FROM block_layouts WHERE block_no = 2)
        AND regexp_full_match(anchor, 'R(0|[1-9][0-9]*)')
        AND regexp_full_match(last_id, 'R(0|[1-9][0-9]*)')
        AND regexp_full_match(lab_cell, 'R(0|[1-9][0-9]*)')
        AND TRY_CAST(lab_cell[2:] AS HUGEINT)
            BETWEEN TRY_CAST(anchor[2:] AS HUGEINT) AND TRY_CAST(last_id[2:] AS HUGEINT)
)
SELECT delivery_id, block_no, row_no, lab_cell AS lab_id,
    CASE WHEN NOT list_contains(words, sample_cell) THEN sample_cell END AS sample_id,
    list_transform(parameter_names, lambda name, i:
        CASE WHEN NOT list_contains(words, cells[first_col + 1 + i])
            THEN cells[first_col + 1 + i] END) AS result_cells
FROM members JOIN block_layouts USING (delivery_id, block_no)
WHERE delivery_id IN (SELECT delivery_id FROM members WHERE block_no = 2)
