-- Each laboratory's deliveries per week.
-- uses: gate_summary
SELECT lab_name, date_trunc('week', received_at)::DATE AS week_start, count(*) AS n_deliveries,
    count(replaces_id) AS n_reissues, count(passes) AS n_checked,
    count(*) FILTER (NOT passes) AS n_stopped
FROM deliveries LEFT JOIN gate_summary USING (delivery_id)
GROUP BY 1, 2
