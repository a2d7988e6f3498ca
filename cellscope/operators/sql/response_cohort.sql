-- Melanoma, miraclib, PBMC rows with a yes/no response, all time points.
WITH f AS (SELECT * FROM {measurement}),
t AS (SELECT sample, SUM(count) AS total_count FROM f GROUP BY sample)
SELECT f.cell_count_id, f.sample, f.population,
       CAST(f.count AS DOUBLE) / NULLIF(t.total_count, 0) * 100 AS percentage,
       lower(f.response) AS response, f.time_from_treatment_start
FROM f JOIN t USING (sample)
WHERE lower(f.condition) = 'melanoma' AND lower(f.treatment) = 'miraclib'
  AND upper(f.sample_type) = 'PBMC' AND lower(f.response) IN ('yes', 'no')
