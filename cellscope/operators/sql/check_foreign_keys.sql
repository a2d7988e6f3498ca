-- Child rows whose parent row is missing, on all three links.
SELECT 'trial_patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, CAST(project_id AS VARCHAR) AS missing_value
FROM trial_patients p WHERE NOT EXISTS (SELECT 1 FROM trial_projects x WHERE x.project_id = p.project_id)
UNION ALL
SELECT 'trial_samples', sample_id, CAST(patient_id AS VARCHAR)
FROM trial_samples s WHERE NOT EXISTS (SELECT 1 FROM trial_patients x WHERE x.patient_id = s.patient_id)
UNION ALL
SELECT 'trial_counts', CAST(cell_count_id AS VARCHAR), sample_id
FROM trial_counts c WHERE NOT EXISTS (SELECT 1 FROM trial_samples x WHERE x.sample_id = c.sample_id)
