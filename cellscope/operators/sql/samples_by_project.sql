-- Distinct baseline samples per project and cohort.
WITH b AS (
  SELECT DISTINCT lower(upper(s.sample_type)) AS cohort, pr.project_code AS project, pa.subject_code AS subject,
         pa.sex, s.sample_id AS sample, s.response
  FROM trial_samples s
  JOIN trial_patients pa ON pa.patient_id = s.patient_id
  JOIN trial_projects pr ON pr.project_id = pa.project_id
  JOIN trial_counts c ON c.sample_id = s.sample_id
  WHERE lower(s.condition) = 'melanoma' AND lower(s.treatment) = 'miraclib'
    AND s.time_from_treatment_start = 0 AND upper(s.sample_type) IN ('PBMC', 'WB')
)
SELECT cohort, project, COUNT(DISTINCT sample) AS n_samples FROM b GROUP BY cohort, project
