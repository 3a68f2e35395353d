-- Each sample once per matching upland visit, or once without any.
-- uses: sample_roster
WITH roster AS (SELECT r.*, profile FROM sample_roster r JOIN deliveries USING (delivery_id)),
matched AS (
    SELECT r.*, start_date FROM roster r LEFT JOIN upland_events u ON u.event_name = derived_event
    WHERE profile = 'id_range'
    UNION ALL
    SELECT r.*, start_date FROM roster r
    LEFT JOIN upland_events u ON u.site_name = r.site_name AND date_num = date_token
    WHERE profile <> 'id_range'
)
SELECT delivery_id, lab_id, sample_id,
    CASE WHEN start_date IS NULL THEN 'TBD' ELSE 'VCSS' END AS protocol, site_name,
    CASE WHEN start_date IS NULL THEN 'TBD' ELSE derived_event END AS event_name, start_date
FROM matched
