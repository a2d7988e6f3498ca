-- Required columns missing from each file's header (exact names).

SELECT file_id, column_name FROM sheet_files, (VALUES ('project'), ('subject'), ('condition'), ('age'), ('sex'), ('treatment'), ('response'), ('sample'), ('sample_type'), ('time_from_treatment_start'), ('b_cell'), ('cd8_t_cell'), ('cd4_t_cell'), ('nk_cell'), ('monocyte')) AS r(column_name)
WHERE NOT list_contains(string_split(header, ','), column_name)
