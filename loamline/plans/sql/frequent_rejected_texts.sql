-- The texts behind at least 1% of the rejections that are no non-detects.
-- uses: clean_values
SELECT raw_value, count(*) AS n_estimate, sum(count(*)) OVER ()::BIGINT AS n_total
FROM clean_values WHERE outcome = 'rejected' AND NOT non_detect
GROUP BY raw_value
QUALIFY 100 * n_estimate >= n_total
