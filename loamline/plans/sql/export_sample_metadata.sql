-- The matched samples of the deliveries that are completed by hand.
-- uses: resolve_sample_events
SELECT delivery_id, protocol, lab_id, sample_id, event_name, site_name, start_date
FROM resolve_sample_events JOIN deliveries USING (delivery_id)
WHERE profile = 'hand_metadata'
