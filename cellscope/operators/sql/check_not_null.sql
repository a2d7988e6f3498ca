-- Required fields that are NULL in typed lines, per column.
WITH scan AS (
  SELECT file_id, line_no,
         CASE WHEN project IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE project END AS project,
         CASE WHEN subject IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE subject END AS subject,
         CASE WHEN condition IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE condition END AS condition,
         CASE WHEN age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE age END AS age,
         CASE WHEN sex IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sex END AS sex,
         CASE WHEN treatment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE treatment END AS treatment,
         CASE WHEN response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE response END AS response,
         CASE WHEN sample IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sample END AS sample,
         CASE WHEN sample_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sample_type END AS sample_type,
         CASE WHEN time_from_treatment_start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE time_from_treatment_start END AS time_from_treatment_start,
         CASE WHEN b_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE b_cell END AS b_cell,
         CASE WHEN cd8_t_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cd8_t_cell END AS cd8_t_cell,
         CASE WHEN cd4_t_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cd4_t_cell END AS cd4_t_cell,
         CASE WHEN nk_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nk_cell END AS nk_cell,
         CASE WHEN monocyte IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE monocyte END AS monocyte
  FROM (SELECT DISTINCT ON (file_id, line_no) * FROM sheet_rows)
),
typed AS (
  SELECT file_id, line_no,
         project,
         subject,
         condition,
         CASE WHEN regexp_matches(age, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS age,
         sex,
         treatment,
         response,
         sample,
         sample_type,
         CASE WHEN regexp_matches(time_from_treatment_start, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN TRY_CAST(regexp_extract(time_from_treatment_start, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS time_from_treatment_start,
         CASE WHEN regexp_matches(b_cell, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN TRY_CAST(regexp_extract(b_cell, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS b_cell,
         CASE WHEN regexp_matches(cd8_t_cell, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN TRY_CAST(regexp_extract(cd8_t_cell, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS cd8_t_cell,
         CASE WHEN regexp_matches(cd4_t_cell, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN TRY_CAST(regexp_extract(cd4_t_cell, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS cd4_t_cell,
         CASE WHEN regexp_matches(nk_cell, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN TRY_CAST(regexp_extract(nk_cell, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS nk_cell,
         CASE WHEN regexp_matches(monocyte, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN TRY_CAST(regexp_extract(monocyte, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS monocyte,
         (coalesce(age IS NOT NULL AND NOT regexp_matches(age, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false) OR coalesce(time_from_treatment_start IS NOT NULL AND NOT regexp_matches(time_from_treatment_start, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false) OR coalesce(b_cell IS NOT NULL AND NOT regexp_matches(b_cell, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false) OR coalesce(cd8_t_cell IS NOT NULL AND NOT regexp_matches(cd8_t_cell, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false) OR coalesce(cd4_t_cell IS NOT NULL AND NOT regexp_matches(cd4_t_cell, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false) OR coalesce(nk_cell IS NOT NULL AND NOT regexp_matches(nk_cell, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false) OR coalesce(monocyte IS NOT NULL AND NOT regexp_matches(monocyte, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false)) AS bad
  FROM scan
)
SELECT column_name, n_null FROM (
  SELECT 'project' AS column_name, COUNT(*) FILTER (WHERE project IS NULL) AS n_null FROM typed
UNION ALL
  SELECT 'subject' AS column_name, COUNT(*) FILTER (WHERE subject IS NULL) AS n_null FROM typed
UNION ALL
  SELECT 'sample' AS column_name, COUNT(*) FILTER (WHERE sample IS NULL) AS n_null FROM typed
UNION ALL
  SELECT 'time_from_treatment_start' AS column_name, COUNT(*) FILTER (WHERE time_from_treatment_start IS NULL) AS n_null FROM typed
UNION ALL
  SELECT 'b_cell' AS column_name, COUNT(*) FILTER (WHERE b_cell IS NULL) AS n_null FROM typed
UNION ALL
  SELECT 'cd8_t_cell' AS column_name, COUNT(*) FILTER (WHERE cd8_t_cell IS NULL) AS n_null FROM typed
UNION ALL
  SELECT 'cd4_t_cell' AS column_name, COUNT(*) FILTER (WHERE cd4_t_cell IS NULL) AS n_null FROM typed
UNION ALL
  SELECT 'nk_cell' AS column_name, COUNT(*) FILTER (WHERE nk_cell IS NULL) AS n_null FROM typed
UNION ALL
  SELECT 'monocyte' AS column_name, COUNT(*) FILTER (WHERE monocyte IS NULL) AS n_null FROM typed
) WHERE n_null > 0
