-- Each value's cleaned text, outcome and number.
-- uses: unpivot_parameters
WITH cleaned AS (
    SELECT c.*,
        CASE WHEN profile = 'id_range' THEN raw_value
            WHEN no_data_marker <> ''
                THEN replace(replace(raw_value, no_data_marker, 'ND'), ' ', '')
            ELSE replace(raw_value, ' ', '') END AS value_text,
        profile <> 'id_range' AND value_text = 'ND' AS no_data,
        CASE WHEN no_data THEN NULL
            WHEN regexp_matches(parameter_raw, CASE WHEN profile = 'id_range'
                THEN '^(Lime_estimate|Texture_Categorical|Peat_Thickness_cm)'
                ELSE '^(Lime|Texture|Peat)' END) THEN -999
            WHEN regexp_full_match(raw_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(raw_value AS DOUBLE))
                THEN TRY_CAST(raw_value AS DOUBLE) END AS numeric_value
    FROM unpivot_parameters c JOIN deliveries USING (delivery_id)
)
SELECT * EXCLUDE (no_data, numeric_value),
    CASE WHEN no_data THEN 'no_data' WHEN numeric_value IS NULL THEN 'rejected'
        ELSE 'accepted' END AS outcome,
    numeric_value, contains(value_text, '<') AS non_detect
FROM cleaned
