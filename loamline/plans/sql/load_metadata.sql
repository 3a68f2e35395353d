-- The sample metadata that loads use: typed-in entries count in one profile only.
-- uses: resolve_sample_events, apply_overrides
SELECT m.* EXCLUDE (overridden), profile
FROM apply_overrides m JOIN deliveries USING (delivery_id) WHERE profile = 'hand_metadata'
UNION ALL
SELECT m.*, profile
FROM resolve_sample_events m JOIN deliveries USING (delivery_id) WHERE profile <> 'hand_metadata'
