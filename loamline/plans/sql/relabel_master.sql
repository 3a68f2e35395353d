-- Master rows with the crosswalk's labels, where it has exactly one set of them.
WITH labels AS (
    SELECT *, count(*) OVER (PARTITION BY parameter_native) AS n
    FROM (SELECT DISTINCT * FROM crosswalk)
    QUALIFY row_number() OVER (PARTITION BY parameter_native) = 1
)
SELECT m.* REPLACE (
        CASE WHEN n = 1 THEN unit_native ELSE unit_raw END AS unit_raw,
        CASE WHEN n = 1 THEN l.parameter_dataset ELSE m.parameter_dataset END AS parameter_dataset,
        CASE WHEN n = 1 THEN l.unit_dataset ELSE m.unit_dataset END AS unit_dataset),
    CASE WHEN n IS NULL THEN 'unmapped' WHEN n > 1 THEN 'ambiguous'
        WHEN unit_native IS DISTINCT FROM m.unit_raw
            OR l.parameter_dataset IS DISTINCT FROM m.parameter_dataset
            OR l.unit_dataset IS DISTINCT FROM m.unit_dataset THEN 'relabelled'
        ELSE 'unchanged' END AS outcome
FROM soil_chemistry m LEFT JOIN labels l ON parameter_native = parameter_raw
