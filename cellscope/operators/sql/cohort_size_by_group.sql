-- Cohort samples and patients per folded treatment, sample type, time point and response.
SELECT lower(s.treatment) AS treatment, upper(s.sample_type) AS sample_type, s.time_from_treatment_start,
       lower(s.response) AS response, COUNT(DISTINCT s.sample_id) AS n_samples,
       COUNT(DISTINCT (pr.project_code, pa.subject_code)) AS n_patients
FROM trial_samples s
JOIN trial_patients pa ON pa.patient_id = s.patient_id
JOIN trial_projects pr ON pr.project_id = pa.project_id
WHERE lower(s.condition) = 'melanoma' AND lower(s.response) IN ('yes', 'no')
  AND EXISTS (SELECT 1 FROM trial_counts c WHERE c.sample_id = s.sample_id)
GROUP BY ALL
