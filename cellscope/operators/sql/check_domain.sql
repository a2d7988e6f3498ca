-- Count rows whose population is not one of the five names (case-sensitive).
SELECT cell_count_id, sample_id, population FROM trial_counts
WHERE population NOT IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte')
