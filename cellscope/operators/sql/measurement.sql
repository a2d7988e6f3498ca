SELECT cell_count_id, project_code AS project, subject_code AS subject, age, sex, sample_id AS sample,
       "condition", treatment, response, sample_type, time_from_treatment_start, population, "count"
FROM trial_projects
INNER JOIN trial_patients USING (project_id)
INNER JOIN trial_samples USING (patient_id)
INNER JOIN trial_counts USING (sample_id)
