-- Baseline melanoma miraclib samples at time 0, PBMC or WB, that have count rows.
SELECT lower(upper(s.sample_type)) AS cohort, s.sample_id AS sample, pr.project_code AS project,
       pa.subject_code AS subject, s.response, s.sample_type
FROM trial_samples s
JOIN trial_patients pa ON pa.patient_id = s.patient_id
JOIN trial_projects pr ON pr.project_id = pa.project_id
WHERE lower(s.condition) = 'melanoma' AND lower(s.treatment) = 'miraclib'
  AND s.time_from_treatment_start = 0 AND upper(s.sample_type) IN ('PBMC', 'WB')
  AND EXISTS (SELECT 1 FROM trial_counts c WHERE c.sample_id = s.sample_id)
