-- Each counted block starts at its anchor's first row below the block before it.
-- uses: id_rows
WITH RECURSIVE numbered AS (
    SELECT l.*, row_number() OVER (PARTITION BY delivery_id ORDER BY block_no) AS nth
    FROM block_layouts l
    WHERE delivery_id IN (
        SELECT delivery_id FROM id_rows
        WHERE profile IN ('three_blocks', 'two_blocks', 'hand_metadata'))
), chain AS (
    SELECT DISTINCT delivery_id, 0::BIGINT AS nth, 0 AS block_no,
        1::BIGINT AS first_row, 1 AS n_rows
    FROM numbered
    UNION ALL
    SELECT b.delivery_id, b.nth, b.block_no,
        (SELECT min(row_no)::BIGINT FROM id_rows r
         WHERE r.delivery_id = b.delivery_id AND r.lab_cell = b.anchor
            AND r.row_no >= c.first_row + c.n_rows AND b.n_rows >= 1),
        b.n_rows
    FROM chain c JOIN numbered b ON b.delivery_id = c.delivery_id AND b.nth = c.nth + 1
)
SELECT delivery_id, block_no, first_row, first_row + n_rows - 1 AS last_row
FROM chain WHERE nth > 0
