-- Row count of each stored table.
SELECT 'trial_projects' AS table_name, COUNT(*) AS n_rows FROM trial_projects
UNION ALL SELECT 'trial_patients', COUNT(*) FROM trial_patients
UNION ALL SELECT 'trial_samples', COUNT(*) FROM trial_samples
UNION ALL SELECT 'trial_counts', COUNT(*) FROM trial_counts
