-- The keys that occur more than once in any lookup.
-- uses: read_wetland_catalog, sample_roster
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'upland_event' AS lookup, NULL::BIGINT AS delivery_id, event_name AS first_key,
        NULL::VARCHAR AS second_key
    FROM upland_events
    UNION ALL
    SELECT 'upland_site_date', NULL, site_name, date_num FROM upland_events
    WHERE date_num IS NOT NULL
    UNION ALL SELECT 'wetland_chem', NULL, chem, NULL FROM read_wetland_catalog
    UNION ALL SELECT 'crosswalk', NULL, parameter_native, NULL FROM crosswalk
    UNION ALL SELECT 'roster', delivery_id, sample_id, NULL FROM sample_roster
)
WHERE first_key IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
