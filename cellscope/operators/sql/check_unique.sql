-- Key values held by two or more rows, for every primary and unique key.
SELECT 'trial_projects' AS table_name, 'project_id' AS key_name, CAST(project_id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM trial_projects GROUP BY project_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'trial_projects', 'project_code', project_code, COUNT(*) FROM trial_projects GROUP BY project_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'trial_patients', 'patient_id', CAST(patient_id AS VARCHAR), COUNT(*) FROM trial_patients GROUP BY patient_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'trial_patients', 'project_id+subject_code', CAST(project_id AS VARCHAR) || '|' || subject_code, COUNT(*)
FROM trial_patients GROUP BY project_id, subject_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'trial_samples', 'sample_id', sample_id, COUNT(*) FROM trial_samples GROUP BY sample_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'trial_counts', 'cell_count_id', CAST(cell_count_id AS VARCHAR), COUNT(*) FROM trial_counts GROUP BY cell_count_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'trial_counts', 'sample_id+population', sample_id || '|' || population, COUNT(*)
FROM trial_counts GROUP BY sample_id, population HAVING COUNT(*) > 1
