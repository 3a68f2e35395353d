-- The rows that all decoded sheets add when non-detects load in the same run.
-- uses: attempted_inserts, load_non_detects
SELECT * EXCLUDE (cell) FROM attempted_inserts
WHERE cell.outcome = 'accepted'
    AND NOT (cell.profile = 'hand_metadata' AND contains(value_text, '<'))
UNION ALL
SELECT * FROM load_non_detects
