-- The rows of each keyed input table that repeat a key or lack a required value.
SELECT 'deliveries' AS table_name, count(*) AS n_rows,
    count(*) - count(DISTINCT [delivery_id]) AS n_repeated,
    count(*) FILTER (delivery_id IS NULL OR file_name IS NULL OR sheet_name IS NULL
        OR profile IS NULL OR first_col IS NULL OR received_at IS NULL) AS n_incomplete
FROM deliveries
UNION ALL
SELECT 'block_layouts', count(*), count(*) - count(DISTINCT [delivery_id, block_no]),
    count(*) FILTER (
        delivery_id IS NULL OR block_no IS NULL OR anchor IS NULL OR parameter_names IS NULL)
FROM block_layouts
UNION ALL
SELECT 'sheet_rows', count(*), count(*) - count(DISTINCT [delivery_id, row_no]),
    count(*) FILTER (delivery_id IS NULL OR row_no IS NULL OR cells IS NULL)
FROM sheet_rows
UNION ALL
SELECT 'workbooks', count(*), count(*) - count(DISTINCT [delivery_id]),
    count(*) FILTER (delivery_id IS NULL OR file_bytes IS NULL)
FROM workbooks
UNION ALL
SELECT 'sample_overrides', count(*), count(*) - count(DISTINCT [entry_id]),
    count(*) FILTER (
        entry_id IS NULL OR delivery_id IS NULL OR sample_id IS NULL OR entered_at IS NULL)
FROM sample_overrides
