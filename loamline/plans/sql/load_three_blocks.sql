-- The appended rows of the sheets with three blocks.
-- uses: loaded_rows
SELECT r.* FROM loaded_rows r JOIN deliveries USING (delivery_id) WHERE profile = 'three_blocks'
