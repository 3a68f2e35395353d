-- Every lab ID is walked to all that it can reach.
-- uses: cut_counted_blocks
WITH RECURSIVE pairs AS (
    SELECT DISTINCT lab_id, sample_id FROM cut_counted_blocks
    WHERE lab_id IS NOT NULL AND sample_id IS NOT NULL
), reach AS (
    SELECT lab_id AS origin, lab_id FROM pairs
    UNION
    SELECT origin, b.lab_id FROM reach JOIN pairs a USING (lab_id) JOIN pairs b USING (sample_id)
)
SELECT lab_id, sample_id, group_id,
    count(DISTINCT lab_id) OVER (PARTITION BY group_id) AS n_lab_ids,
    count(DISTINCT sample_id) OVER (PARTITION BY group_id) AS n_sample_ids
FROM pairs JOIN (SELECT lab_id, min(origin) AS group_id FROM reach GROUP BY 1) USING (lab_id)
