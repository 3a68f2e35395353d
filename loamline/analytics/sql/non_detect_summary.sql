-- The share and limits of non-detects per parameter and year.
SELECT parameter_dataset, year_sampled, count(*) AS n_rows,
    count(*) FILTER (data_flag = '<') AS n_non_detects, n_non_detects / n_rows AS share,
    min(detection_limit) AS lowest_limit, max(detection_limit) AS highest_limit
FROM (
    SELECT *, CASE WHEN data_flag = '<' AND regexp_full_match(value_text, '[0-9]+(\.[0-9]+)?')
        THEN TRY_CAST(value_text AS DOUBLE) END AS detection_limit
    FROM soil_chemistry
)
GROUP BY 1, 2 HAVING n_non_detects > 0
