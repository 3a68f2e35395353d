-- The Jaccard similarity of all deliveries that share any result.
-- uses: unpivot_parameters
WITH content AS (
    SELECT *, count(*) OVER (PARTITION BY delivery_id) AS size
    FROM (SELECT DISTINCT delivery_id, replaces_id, sample_id, parameter_raw, raw_value
          FROM unpivot_parameters JOIN deliveries USING (delivery_id)
          WHERE sample_id IS NOT NULL AND parameter_raw IS NOT NULL)
)
SELECT a.delivery_id AS delivery_a, b.delivery_id AS delivery_b,
    count(*) / (a.size + b.size - count(*)) AS similarity,
    bool_or(a.replaces_id = b.delivery_id OR b.replaces_id = a.delivery_id) IS TRUE AS declared
FROM content a JOIN content b USING (sample_id, parameter_raw, raw_value)
WHERE a.delivery_id < b.delivery_id
GROUP BY 1, 2, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
