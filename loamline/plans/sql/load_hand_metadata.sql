-- The appended rows of the sheets that are completed by hand.
-- uses: loaded_rows
SELECT r.* FROM loaded_rows r JOIN deliveries USING (delivery_id) WHERE profile = 'hand_metadata'
