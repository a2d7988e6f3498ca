-- Stored rows that must go, with the reason and, for repeats, the id that stays.
WITH projects AS (
    SELECT project_id, MIN(project_id) OVER (PARTITION BY project_code) AS kept FROM trial_projects
),
patients AS (
    SELECT p.patient_id, r.kept IS NULL AS orphan,
        MIN(p.patient_id) OVER (PARTITION BY r.kept, p.subject_code) AS kept
    FROM trial_patients AS p LEFT JOIN projects AS r USING (project_id)
),
samples AS (
    SELECT sample_id, patient_id NOT IN (SELECT patient_id FROM patients WHERE NOT orphan) AS orphan FROM trial_samples
),
counts AS (
    SELECT cell_count_id, sample_id, population,
        CASE
            WHEN sample_id NOT IN (SELECT sample_id FROM samples WHERE NOT orphan) THEN 'orphan'
            WHEN population NOT IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte') THEN 'unknown_population'
        END AS fault
    FROM trial_counts
),
keyed_counts AS (
    SELECT *, MIN(cell_count_id) OVER (PARTITION BY fault, sample_id, population) AS kept FROM counts
)
SELECT 'trial_projects' AS table_name, CAST(project_id AS VARCHAR) AS row_id, 'repeated' AS reason, CAST(kept AS VARCHAR) AS kept_id
FROM projects WHERE project_id <> kept
UNION ALL
SELECT 'trial_patients', CAST(patient_id AS VARCHAR), CASE WHEN orphan THEN 'orphan' ELSE 'repeated' END,
    CASE WHEN NOT orphan THEN CAST(kept AS VARCHAR) END
FROM patients WHERE orphan OR patient_id <> kept
UNION ALL
SELECT 'trial_samples', sample_id, 'orphan', NULL FROM samples WHERE orphan
UNION ALL
SELECT 'trial_counts', CAST(cell_count_id AS VARCHAR), COALESCE(fault, 'repeated'), CASE WHEN fault IS NULL THEN CAST(kept AS VARCHAR) END
FROM keyed_counts WHERE fault IS NOT NULL OR cell_count_id <> kept
