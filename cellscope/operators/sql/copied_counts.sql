-- Pairs of samples with the same positive count in four or five populations.
WITH largest AS (
    SELECT s.sample_id, s.patient_id, p.population, MAX(c.count) AS n
    FROM trial_samples AS s
    CROSS JOIN (VALUES ('b_cell'), ('cd8_t_cell'), ('cd4_t_cell'), ('nk_cell'), ('monocyte')) AS p (population)
    LEFT JOIN trial_counts AS c ON c.sample_id = s.sample_id AND c.population = p.population
    GROUP BY s.sample_id, s.patient_id, p.population
),
agreeing AS (
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, list(a.population) AS populations,
        any_value(a.patient_id = b.patient_id) AS same_patient
    FROM largest AS a
    JOIN largest AS b ON a.population = b.population AND a.n = b.n AND a.n > 0 AND a.sample_id < b.sample_id
    GROUP BY a.sample_id, b.sample_id
    HAVING COUNT(*) >= 4
)
SELECT sample_a, sample_b, len(populations) AS n_equal,
    list_filter(['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'], lambda p: NOT list_contains(populations, p))[1]
        AS other_population,
    same_patient
FROM agreeing
