-- The delivered names that the crosswalk lacks.
-- uses: parameter_counts
SELECT * FROM parameter_counts ANTI JOIN crosswalk ON parameter_native = parameter_raw
