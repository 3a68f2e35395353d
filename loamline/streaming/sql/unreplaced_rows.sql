-- The loaded rows of the deliveries that no passing reissue replaces.
-- uses: loaded_rows, gate_summary
SELECT * FROM loaded_rows WHERE delivery_id NOT IN (
    SELECT replaces_id FROM deliveries JOIN gate_summary USING (delivery_id)
    WHERE passes AND replaces_id <> delivery_id)
