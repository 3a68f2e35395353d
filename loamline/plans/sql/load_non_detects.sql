-- The results below the detection limit, flagged and with the limit as their text.
-- uses: attempted_inserts
SELECT * EXCLUDE (cell) REPLACE (
    '<' AS data_flag,
    regexp_replace(replace(value_text, '<', ''),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS value_text,
    NULL::DOUBLE AS min_value,
    NULL::DOUBLE AS max_value)
FROM attempted_inserts WHERE cell.profile = 'hand_metadata' AND contains(value_text, '<')
