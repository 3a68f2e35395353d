-- The master table with each incoming visit and parameter taken from its latest delivery.
-- uses: loaded_rows
WITH incoming AS (
    SELECT r.* EXCLUDE (block_no, row_no)
    FROM loaded_rows r JOIN deliveries USING (delivery_id) WHERE event_name <> 'TBD'
    QUALIFY rank() OVER (
        PARTITION BY event_name, parameter_raw ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT NULL, * FROM soil_chemistry ANTI JOIN incoming USING (event_name, parameter_raw)
