-- The lines of the blocks of both kinds.
-- uses: cut_counted_blocks, cut_id_range_blocks
SELECT * FROM cut_counted_blocks UNION ALL SELECT * FROM cut_id_range_blocks
