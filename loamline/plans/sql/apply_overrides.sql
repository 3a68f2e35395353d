-- Matched metadata, replaced by the current typed-in entry where there is one.
-- uses: resolve_sample_events, current_overrides
SELECT delivery_id, lab_id, sample_id, o.protocol, o.site_name, o.event_name,
    CASE WHEN regexp_full_match(start_date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND NOT ends_with(start_date_text, '0000')
        THEN try_strptime(start_date_text, '%m/%d/%Y') END AS start_date,
    true AS overridden
FROM resolve_sample_events JOIN current_overrides o USING (delivery_id, sample_id)
UNION ALL
SELECT *, false
FROM resolve_sample_events ANTI JOIN current_overrides USING (delivery_id, sample_id)
