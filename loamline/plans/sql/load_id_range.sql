-- The appended rows of the sheets that are cut by a range of lab IDs.
-- uses: loaded_rows
SELECT r.* FROM loaded_rows r JOIN deliveries USING (delivery_id) WHERE profile = 'id_range'
