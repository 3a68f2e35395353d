-- How each attempted insert ended.
-- uses: attempted_inserts
SELECT delivery_id, block_no, row_no, event_name, parameter_raw, cell.raw_value AS raw_value,
    CASE WHEN cell.outcome = 'accepted' THEN 'appended' ELSE 'failed' END AS status,
    CASE WHEN cell.outcome = 'rejected' THEN 'non_numeric_value' END AS reason
FROM attempted_inserts
