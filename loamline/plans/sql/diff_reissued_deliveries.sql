-- The values in which a reissue differs from the delivery that it replaces.
-- uses: unpivot_parameters
WITH pairs AS (
    SELECT delivery_id, replaces_id FROM deliveries
    WHERE delivery_id IN (SELECT delivery_id FROM unpivot_parameters)
        AND replaces_id IN (SELECT delivery_id FROM unpivot_parameters)
), firsts AS (
    SELECT * FROM unpivot_parameters WHERE lab_id IS NOT NULL AND parameter_raw IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id, lab_id, parameter_raw ORDER BY row_no, column_no) = 1
), earlier AS (
    SELECT p.*, lab_id, parameter_raw, sample_id AS old_sample_id, raw_value AS old_value
    FROM pairs p JOIN firsts f ON f.delivery_id = p.replaces_id
), later AS (
    SELECT p.*, lab_id, parameter_raw, sample_id AS new_sample_id, raw_value AS new_value
    FROM pairs p JOIN firsts USING (delivery_id)
)
SELECT delivery_id, replaces_id, lab_id, parameter_raw,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    old_sample_id, new_sample_id, old_value, new_value
FROM earlier FULL JOIN later USING (delivery_id, replaces_id, lab_id, parameter_raw)
WHERE old_value IS DISTINCT FROM new_value OR old_sample_id IS DISTINCT FROM new_sample_id
