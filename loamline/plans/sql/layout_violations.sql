-- Unusable layouts, missing anchors and sheets that are too narrow.
-- uses: locate_anchors, cut_id_range_blocks
WITH checked AS (
    SELECT d.*, coalesce(first_col >= 1 AND
        (SELECT list(block_no ORDER BY block_no) FROM block_layouts l
         WHERE l.delivery_id = d.delivery_id)
        = CASE WHEN profile = 'three_blocks' THEN [1, 2, 3]
            WHEN profile IN ('id_range', 'two_blocks', 'hand_metadata') THEN [1, 2] END,
        false) AS usable
    FROM deliveries d SEMI JOIN sheet_rows USING (delivery_id)
), stored_cells AS (
    SELECT delivery_id, generate_subscripts(cells, 1) AS col_no, unnest(cells) AS cell
    FROM sheet_rows
)
SELECT delivery_id, 0 AS block_no, 'bad_layout' AS reason FROM checked WHERE NOT usable
UNION ALL
SELECT delivery_id, min(block_no), 'missing_anchor'
FROM checked JOIN locate_anchors USING (delivery_id)
WHERE usable AND first_row IS NULL GROUP BY delivery_id
UNION ALL
SELECT delivery_id, 1, 'missing_anchor'
FROM checked ANTI JOIN cut_id_range_blocks USING (delivery_id)
WHERE usable AND profile = 'id_range'
UNION ALL
SELECT d.delivery_id, block_no, 'too_narrow'
FROM checked d JOIN block_layouts USING (delivery_id)
WHERE usable AND NOT EXISTS (
    SELECT 1 FROM stored_cells c WHERE c.delivery_id = d.delivery_id AND cell IS NOT NULL
        AND col_no >= len(parameter_names) + first_col + 1)
