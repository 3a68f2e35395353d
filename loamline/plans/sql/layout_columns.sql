-- Every named column of every registered block.
SELECT delivery_id, block_no, generate_subscripts(parameter_names, 1)::INT AS column_no,
    unnest(parameter_names) AS parameter_raw
FROM block_layouts
