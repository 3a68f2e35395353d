-- Every sheet row of a registered delivery, with its two ID cells as stored.
SELECT r.*, d.profile, d.first_col::BIGINT AS first_col,
    CASE WHEN d.first_col >= 1 THEN cells[d.first_col] END AS lab_cell,
    CASE WHEN d.first_col >= 1 THEN cells[d.first_col::BIGINT + 1] END AS sample_cell
FROM sheet_rows r JOIN deliveries d USING (delivery_id)
