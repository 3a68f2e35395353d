-- The stored dates and years that differ from their visit's one catalog date.
-- uses: catalog_rows
SELECT protocol, event_name, start_date AS old_start_date, year_sampled AS old_year,
    new_start_date, year(new_start_date)::INT AS new_year, count(*) AS n_rows
FROM soil_chemistry JOIN (
    SELECT protocol, event_name, min(start_date) AS new_start_date FROM catalog_rows
    GROUP BY ALL HAVING count(DISTINCT start_date) = 1
) USING (protocol, event_name)
WHERE start_date IS DISTINCT FROM new_start_date OR year_sampled IS DISTINCT FROM new_year
GROUP BY ALL
