-- The routine parameters of its protocol and year that each visit lacks.
WITH results AS (
    SELECT DISTINCT protocol, year_sampled, event_name, parameter_dataset FROM soil_chemistry
    WHERE protocol IS NOT NULL AND year_sampled IS NOT NULL AND event_name <> 'TBD'
        AND parameter_dataset IS NOT NULL
), visits AS (
    SELECT protocol, year_sampled, event_name,
        count(*) OVER (PARTITION BY protocol, year_sampled) AS n_events
    FROM results GROUP BY 1, 2, 3
), usage AS (
    SELECT protocol, year_sampled, parameter_dataset, count(*) AS n_having FROM results GROUP BY ALL
)
SELECT protocol, year_sampled, event_name, parameter_dataset, n_events, n_having
FROM visits JOIN usage USING (protocol, year_sampled)
ANTI JOIN results USING (protocol, year_sampled, event_name, parameter_dataset)
WHERE 5 * n_having >= 4 * n_events
