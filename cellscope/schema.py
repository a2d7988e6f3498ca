"""Names, column lists and table schemas shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# The five measured immune-cell populations, in reporting order.
POPULATIONS: tuple[str, ...] = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# The fifteen fields of one input line, in canonical order.
INPUT_COLUMNS: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
    *POPULATIONS,
)

TEXT_FIELDS: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
)

NUMERIC_FIELDS: tuple[str, ...] = ("age", "time_from_treatment_start", *POPULATIONS)

LABEL_FIELDS: tuple[str, ...] = ("condition", "treatment", "response", "sample_type")

# Fields that must be present on a loadable line.
REQUIRED_VALUES: tuple[str, ...] = (
    "project",
    "subject",
    "sample",
    "time_from_treatment_start",
    *POPULATIONS,
)

# Cell texts read as missing values: the default missing-value tokens of the
# common CSV readers, matched exactly (case-sensitive, untrimmed).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Default cohort definitions.
RESPONSE_COHORT = {"condition": "melanoma", "treatment": "miraclib", "sample_type": "PBMC"}
RESPONSE_ARMS: tuple[str, str] = ("yes", "no")
BASELINE_SAMPLE_TYPES: tuple[str, ...] = ("PBMC", "WB")
MALE_SPELLINGS: tuple[str, ...] = ("m", "male")
SIGNIFICANCE_LEVEL = 0.05

PROJECTS_SCHEMA = T.StructType(
    [T.StructField("project_id", T.LongType()), T.StructField("project_code", T.StringType())]
)
PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("subject_code", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("sex", T.StringType()),
    ]
)
SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("condition", T.StringType()),
        T.StructField("treatment", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("sample_type", T.StringType()),
        T.StructField("time_from_treatment_start", T.LongType()),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("cell_count_id", T.LongType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("population", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

SHEET_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
    ]
)
SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in INPUT_COLUMNS],
        T.StructField("notes", T.StringType()),
    ]
)
