-- How each delivery ends when all decoded sheets load together with their non-detects.
-- uses: gate_summary, attempted_inserts, clean_values, load_non_detects
SELECT d.delivery_id, d.profile,
    CASE WHEN passes THEN 'loaded' WHEN NOT passes THEN 'stopped' ELSE 'no_sheet' END AS status,
    (SELECT count(*) FROM attempted_inserts WHERE delivery_id = d.delivery_id
        AND (cell.outcome = 'accepted'
            OR cell.profile = 'hand_metadata' AND contains(value_text, '<'))) AS n_appended,
    (SELECT count(*) FROM load_non_detects WHERE delivery_id = d.delivery_id) AS n_non_detects,
    (SELECT count(*) FROM clean_values WHERE delivery_id = d.delivery_id AND passes
        AND outcome = 'rejected' AND NOT (non_detect AND d.profile = 'hand_metadata')) AS n_rejected
FROM deliveries d LEFT JOIN gate_summary USING (delivery_id)
