-- Each visit's lower median beside that of the visit before.
-- uses: readings
SELECT *, lag(event_name) OVER series AS previous_event,
    visit_value - lag(visit_value) OVER series AS change,
    (start_date::DATE - lag(start_date::DATE) OVER series)::INT AS days_between
FROM (
    SELECT site_name, parameter_dataset, event_name, min(start_date) AS start_date,
        list(reading ORDER BY reading)[(count(*) + 1) // 2] AS visit_value
    FROM readings
    WHERE site_name IS NOT NULL AND parameter_dataset IS NOT NULL AND event_name <> 'TBD'
        AND start_date IS NOT NULL
    GROUP BY 1, 2, 3
)
WINDOW series AS (PARTITION BY site_name, parameter_dataset ORDER BY start_date, event_name)
