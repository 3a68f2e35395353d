-- The samples with a metadata row that names no visit.
-- uses: load_metadata
SELECT DISTINCT delivery_id, lab_id, sample_id, profile <> 'hand_metadata' AS stops_load
FROM load_metadata WHERE event_name = 'TBD'
