-- The values whose sample is off the roster, or typed in without an event.
-- uses: unpivot_parameters, sample_roster, current_overrides
SELECT c.* EXCLUDE (lab_id)
FROM unpivot_parameters c JOIN deliveries USING (delivery_id)
WHERE NOT EXISTS (
        SELECT 1 FROM sample_roster r
        WHERE r.delivery_id = c.delivery_id AND r.sample_id = c.sample_id)
    OR profile = 'hand_metadata' AND EXISTS (
        SELECT 1 FROM current_overrides o
        WHERE o.delivery_id = c.delivery_id AND o.sample_id = c.sample_id AND o.event_name IS NULL)
