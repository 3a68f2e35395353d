-- Each sample's latest typed-in entry.
SELECT delivery_id, sample_id, entry_id, protocol, site_name, event_name, start_date_text,
    entered_at, count(*) OVER (PARTITION BY delivery_id, sample_id) AS n_entries
FROM sample_overrides
QUALIFY row_number() OVER (
    PARTITION BY delivery_id, sample_id ORDER BY entered_at DESC, entry_id DESC) = 1
