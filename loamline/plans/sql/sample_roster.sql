-- The samples of each delivery's roster block, and the parts of their labels.
-- uses: block_lines
SELECT DISTINCT delivery_id, lab_id, sample_id, left(sample_id, 8) AS site_name,
    array_to_string(string_split(sample_id, '_')[1:3], '_') AS derived_event,
    coalesce(string_split(sample_id, '_')[3], '') AS date_token
FROM block_lines JOIN deliveries USING (delivery_id)
WHERE block_no = CASE WHEN profile = 'id_range' THEN 1 ELSE 2 END
    AND lab_id IS NOT NULL AND sample_id IS NOT NULL
