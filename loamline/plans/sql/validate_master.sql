-- The stored rows that break each rule of loading.
WITH expected AS (
    SELECT *, CASE WHEN regexp_matches(parameter_raw, '^(Lime|Texture|Peat)') THEN -999
        WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(value_text AS DOUBLE))
            THEN TRY_CAST(value_text AS DOUBLE) END AS number
    FROM soil_chemistry
)
SELECT *, count(*) AS n_rows
FROM (
    SELECT event_name, parameter_raw, unnest([
        CASE WHEN event_name IS NULL OR event_name = 'TBD' THEN 'no_event' END,
        CASE WHEN year_sampled IS DISTINCT FROM year(start_date) THEN 'wrong_year' END,
        CASE WHEN parameter_dataset IS NULL THEN 'no_label' END,
        CASE WHEN data_flag = '<' AND coalesce(min_value, max_value) IS NOT NULL
            THEN 'non_detect_number' END,
        CASE WHEN data_flag IS DISTINCT FROM '<'
            AND (min_value = number AND max_value = number) IS NOT TRUE THEN 'wrong_number' END
    ]) AS rule
    FROM expected
)
WHERE rule IS NOT NULL GROUP BY ALL
