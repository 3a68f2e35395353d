-- The number of values per delivery and parameter name.
-- uses: unpivot_parameters
SELECT delivery_id, parameter_raw, count(*) AS n_cells FROM unpivot_parameters GROUP BY ALL
