-- Upland matches, replaced by wetland ones where there are any.
-- uses: match_upland_events, read_wetland_catalog
SELECT delivery_id, lab_id, sample_id, 'WEI' AS protocol, site_name, w.event_name, w.start_date
FROM match_upland_events JOIN read_wetland_catalog w ON chem = sample_id
UNION ALL
SELECT * FROM match_upland_events ANTI JOIN read_wetland_catalog ON chem = sample_id
