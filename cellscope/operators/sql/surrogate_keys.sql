-- Dense ids from 1 over the distinct stored sample ids in binary order.
SELECT sample_id, CAST(row_number() OVER (ORDER BY sample_id) AS BIGINT) AS ordinal
FROM (SELECT DISTINCT sample_id FROM trial_samples)
