-- The columns whose header differs from their registered name by more than spaces and case.
-- uses: id_rows, block_lines, layout_columns
WITH headers AS (
    SELECT delivery_id, block_no, column_no, parameter_raw,
        cells[first_col + 1 + column_no] AS header_text,
        translate(header_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS seen,
        translate(parameter_raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS due
    FROM (SELECT delivery_id, block_no, min(row_no) - 1 AS row_no FROM block_lines GROUP BY 1, 2)
    JOIN layout_columns USING (delivery_id, block_no)
    LEFT JOIN id_rows USING (delivery_id, row_no)
)
SELECT * EXCLUDE (seen, due),
    (SELECT min(column_no) FROM headers
     WHERE delivery_id = h.delivery_id AND block_no = h.block_no AND seen = h.due) AS found_at
FROM headers h WHERE (seen = due) IS NOT TRUE
