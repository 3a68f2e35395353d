-- The visits without stored results, and the deliveries that cover them.
-- uses: catalog_rows, resolve_sample_events
SELECT protocol, event_name, min(v.start_date) AS start_date,
    count(DISTINCT delivery_id) AS n_deliveries
FROM (SELECT * FROM catalog_rows ANTI JOIN soil_chemistry USING (protocol, event_name)) v
LEFT JOIN resolve_sample_events USING (protocol, event_name)
GROUP BY 1, 2
