-- The rows that the loads of all profiles append together.
-- uses: attempted_inserts
SELECT * EXCLUDE (cell) FROM attempted_inserts WHERE cell.outcome = 'accepted'
