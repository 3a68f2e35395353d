-- The rows of both field catalogs that name their visit.
SELECT 'VCSS' AS protocol, event_name, start_date FROM upland_events WHERE event_name IS NOT NULL
UNION ALL
SELECT 'WEI', event_name, start_date FROM wetland_events WHERE event_name IS NOT NULL
