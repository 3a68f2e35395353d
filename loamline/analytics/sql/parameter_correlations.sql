-- Pearson's coefficient of every two parameters' logarithms over their common visits.
-- uses: readings
WITH logs AS (
    SELECT event_name, parameter_dataset,
        ln(list(reading ORDER BY reading)[(count(*) + 1) // 2]) AS x
    FROM readings WHERE reading > 0 AND event_name <> 'TBD' GROUP BY 1, 2
)
SELECT a.parameter_dataset AS parameter_a, b.parameter_dataset AS parameter_b, count(*) AS n_events,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM logs a JOIN logs b USING (event_name)
WHERE a.parameter_dataset < b.parameter_dataset
GROUP BY 1, 2 HAVING count(*) >= 3
