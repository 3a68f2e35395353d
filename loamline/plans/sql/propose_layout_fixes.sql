-- The runs of sample lines that no registered block describes.
-- uses: id_rows
WITH marked AS (
    SELECT delivery_id, row_no, lab_cell,
        regexp_full_match(lab_cell, '[Rr][0-9]+|[0-9]{4}[Ss][0-9]+') AS is_line,
        count(*) FILTER (NOT is_line) OVER (PARTITION BY delivery_id ORDER BY row_no) AS run
    FROM id_rows WHERE profile <> 'id_range' AND lab_cell <> ''
), found AS (
    SELECT delivery_id, row_number() OVER (PARTITION BY delivery_id ORDER BY run)::INT AS block_no,
        arg_min(lab_cell, row_no) AS anchor, min(row_no) AS first_row,
        max(row_no) - min(row_no) + 1 AS n_rows
    FROM marked WHERE is_line GROUP BY delivery_id, run
)
SELECT * FROM found ANTI JOIN block_layouts USING (delivery_id, block_no, anchor, n_rows)
