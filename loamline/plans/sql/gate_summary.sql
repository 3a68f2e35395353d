-- Each sheet's violations by gate, and whether it may load.
-- uses: layout_violations, unresolved_samples, unmapped_parameters, orphan_measurements
SELECT *, n_layout + n_unmapped + n_orphans = 0
    AND (n_unresolved = 0 OR profile = 'hand_metadata') AS passes
FROM (
    SELECT delivery_id, profile,
        (SELECT count(*) FROM layout_violations WHERE delivery_id = d.delivery_id) AS n_layout,
        (SELECT count(*) FROM unresolved_samples WHERE delivery_id = d.delivery_id) AS n_unresolved,
        (SELECT count(*) FROM unmapped_parameters WHERE delivery_id = d.delivery_id) AS n_unmapped,
        (SELECT count(*) FROM orphan_measurements WHERE delivery_id = d.delivery_id) AS n_orphans
    FROM deliveries d SEMI JOIN sheet_rows USING (delivery_id)
)
