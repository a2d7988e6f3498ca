-- Each analysis row's key, sample, population, count and its sample's total.
WITH f AS (SELECT * FROM {measurement})
SELECT cell_count_id, sample, population, count,
       CAST(SUM(count) OVER (PARTITION BY sample) AS BIGINT) AS total_count
FROM f
