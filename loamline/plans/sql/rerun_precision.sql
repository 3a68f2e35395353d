-- The range of a sample's results over its lab IDs.
-- uses: clean_values
SELECT delivery_id, sample_id, parameter_raw, count(*) AS n_runs,
    min(numeric_value) AS low, max(numeric_value) AS high,
    CASE WHEN low = 0 AND high = 0 THEN 0
        ELSE 200 * (high - low) / (abs(high) + abs(low)) END AS percent_difference
FROM (
    SELECT * FROM clean_values
    WHERE outcome = 'accepted' AND numeric_value <> -999
        AND lab_id IS NOT NULL AND sample_id IS NOT NULL AND parameter_raw IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id, sample_id, parameter_raw, lab_id ORDER BY row_no, column_no) = 1
)
GROUP BY 1, 2, 3 HAVING count(*) > 1
