-- How many rows each counted block has.
-- uses: locate_anchors
SELECT a.delivery_id, block_no, first_row, count(row_no) AS n_arrived,
    first_row IS NOT NULL AND count(row_no) = n_rows AS complete
FROM locate_anchors a JOIN block_layouts USING (delivery_id, block_no)
LEFT JOIN sheet_rows r ON r.delivery_id = a.delivery_id AND row_no BETWEEN first_row AND last_row
GROUP BY 1, 2, 3, n_rows
