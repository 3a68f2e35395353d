-- The days from visit to first report, per laboratory and year.
-- uses: resolve_sample_events
WITH waits AS (
    SELECT lab_name, year(received_at)::INT AS year_received,
        (received_at::DATE - min(start_date)::DATE)::INT AS days
    FROM resolve_sample_events JOIN deliveries USING (delivery_id)
    WHERE replaces_id IS NULL AND start_date IS NOT NULL
    GROUP BY delivery_id, sample_id, lab_name, received_at
)
SELECT lab_name, year_received, count(*) AS n_samples,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM waits GROUP BY 1, 2
