-- Cohort values of the five populations with a percentage, tagged by arm.
WITH f AS (SELECT * FROM {measurement}),
t AS (SELECT sample, SUM(count) AS total_count FROM f GROUP BY sample),
r AS (
  SELECT f.cell_count_id, f.population, lower(f.response) AS arm,
         CAST(f.count AS DOUBLE) / NULLIF(t.total_count, 0) * 100 AS percentage
  FROM f JOIN t USING (sample)
  WHERE lower(f.condition) = 'melanoma' AND lower(f.treatment) = 'miraclib'
    AND upper(f.sample_type) = 'PBMC' AND lower(f.response) IN ('yes', 'no')
)
SELECT * FROM r
WHERE population IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte')
  AND percentage IS NOT NULL
