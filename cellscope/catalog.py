"""Named jobs over one data folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir``
(``trial_*.parquet`` for stored tables, ``sheet_*.parquet`` for uploads) and
returns a DataFrame. Jobs with outputs write them to a fresh folder under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import baseline as bl
from cellscope.operators import cohorts as co
from cellscope.operators import followup as fu
from cellscope.operators import frequencies as fq
from cellscope.operators import history as hs
from cellscope.operators import ingest as ig
from cellscope.operators import model as md
from cellscope.operators import quality as ql
from cellscope.operators import quarantine as qr
from cellscope.operators import ranking as rk
from cellscope.operators import reconcile as rc
from cellscope.operators import repair as rr
from cellscope.operators import reporting as rp
from cellscope.operators import resent as rt
from cellscope.operators import sheet_faults as sf
from cellscope.operators import stats as st
from cellscope.plans import cohort_tables as ct
from cellscope.plans import corrections as cr
from cellscope.plans import handover as ho
from cellscope.plans import load as ld
from cellscope.plans import publish as pb
from cellscope.plans import repair as rj
from cellscope.plans import sample_log as sl
from cellscope.plans import upsert as up
from cellscope.plans import verify as vf
from cellscope.plans import view as vw
from cellscope.session import fresh_output_dir
from cellscope.sources import results as rs
from cellscope.sources import store
from cellscope.sources.tables import read_sheets, read_trial_tables, table_row_counts
from cellscope.streaming import sheet_stream as ss


def _trial(spark: SparkSession, data_dir: str):
    return read_trial_tables(spark, data_dir)


# -- frequencies -------------------------------------------------------------------------


def analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return fq.analysis_frame(_trial(spark, data_dir))


def sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fq.sample_totals(fq.analysis_frame(_trial(spark, data_dir)))


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fq.attach_totals_table(_trial(spark, data_dir))


def relative_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return fq.relative_frequency(_trial(spark, data_dir))


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fq.summary_table(fq.relative_frequency(_trial(spark, data_dir)))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_row_counts(_trial(spark, data_dir))


# -- cohorts -----------------------------------------------------------------------------


def fold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fq.relative_frequency(_trial(spark, data_dir))
    return co.fold_labels(rows).select(
        "cell_count_id", "condition", "treatment", "response", "sex", "sample_type"
    )


def response_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.response_cohort(_trial(spark, data_dir))


def response_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.response_arms(co.response_cohort_rows(_trial(spark, data_dir)))


def baseline_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.baseline_cohort(_trial(spark, data_dir))


def male_responder_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.male_responder_cohort(_trial(spark, data_dir))


def avg_b_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.avg_b_cell(_trial(spark, data_dir))


def cohort_size_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.cohort_size_by_group(_trial(spark, data_dir))


# -- baseline ----------------------------------------------------------------------------


def baseline_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.baseline_subset(_trial(spark, data_dir))


def samples_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.samples_by_project(bl.baseline_subset(_trial(spark, data_dir)))


def subjects_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.subjects_by_response(bl.baseline_subset(_trial(spark, data_dir)))


def subjects_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.subjects_by_sex(bl.baseline_subset(_trial(spark, data_dir)))


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.report_metrics(_trial(spark, data_dir))


# -- statistics --------------------------------------------------------------------------


def _arms(spark: SparkSession, data_dir: str, split=()) -> DataFrame:
    return co.response_arms(co.response_cohort_rows(_trial(spark, data_dir)), extra_cols=split)


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = st.value_ranks(_arms(spark, data_dir), ["population"])
    return st.arm_summary(ranks, ["population"])


def mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = st.value_ranks(_arms(spark, data_dir), ["population"])
    return (
        st.mann_whitney_u(ranks, ["population"])
        .where((F.col("n1") > 0) & (F.col("n2") > 0))
        .select("population", "n1", "n2", "u")
    )


def mann_whitney_p(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = st.value_ranks(_arms(spark, data_dir), ["population"])
    return st.mann_whitney_tests(ranks, ["population"]).select("population", "method", "p_asymptotic", "p")


def mann_whitney_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = st.value_ranks(_arms(spark, data_dir), ["population"])
    return (
        st.mann_whitney_tests(ranks, ["population"])
        .where(F.col("method") == "exact")
        .select("population", "u", "p_exact")
    )


def response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.response_comparison(co.response_cohort_rows(_trial(spark, data_dir)))


def bh_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_stats(spark, data_dir).select(
        "population", F.col("p_value").alias("p"), F.col("p_adjusted_bh").alias("q")
    )


def significance_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_stats(spark, data_dir).select("population", "significant_0_05")


def response_stats_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = co.response_cohort_rows(_trial(spark, data_dir))
    return st.response_comparison(rows, ["project"])


def response_stats_by_timepoint(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = co.response_cohort_rows(_trial(spark, data_dir))
    return st.response_comparison(rows, ["time_from_treatment_start"])


def response_stats_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.response_comparison(co.treatment_cohort_rows(_trial(spark, data_dir)), ["treatment"])


def response_change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return fu.response_change_from_baseline(co.response_cohort_rows(_trial(spark, data_dir)))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.cohort_attrition(_trial(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.boxplot_stats(_arms(spark, data_dir))


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_boxplot_stats(_arms(spark, data_dir))


def approx_arm_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    quantiles = st.approx_arm_quantiles(_arms(spark, data_dir))
    return quantiles.select("population", "arm", "n", F.col("median").alias("median_pct"))


def approx_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.approx_subject_counts(_trial(spark, data_dir))


def response_signature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.response_signature_model(co.response_cohort_rows(_trial(spark, data_dir)))


def _cohort_tables(spark: SparkSession, data_dir: str) -> ct.CohortTables:
    return ct.save_cohort_tables(spark, _trial(spark, data_dir), f"trial_{uuid.uuid4().hex}")


def bucketed_relative_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the tables bucketed by sample, then derives the full summary from them without a shuffle."""
    return ct.cohort_frequencies(_cohort_tables(spark, data_dir)).select(*fq.RELATIVE_FREQUENCY_COLUMNS)


def clustered_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the tables with each cohort condition in its own files, then compares responders in them."""
    return st.response_comparison(ct.stored_response_rows(_cohort_tables(spark, data_dir)))


# -- reporting ---------------------------------------------------------------------------


def response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.response_rate(response_stats(spark, data_dir))


def mean_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.mean_comparison(response_stats(spark, data_dir))


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.overview_metrics(summary_table(spark, data_dir), response_stats(spark, data_dir))


def row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.row_numbers(summary_table(spark, data_dir))


def ordered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.ordered_results(baseline_subset(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _trial(spark, data_dir)
    return rp.table_preview(
        fq.summary_table(fq.relative_frequency(tables)),
        st.response_comparison(co.response_cohort_rows(tables)),
        bl.baseline_subset(tables),
    )


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.json_records(response_stats(spark, data_dir), [rp.population_order()])


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = _trial(spark, data_dir).samples
    return rk.dense_ids(samples, ["sample_id"], "ordinal")


# -- stored-table checks ------------------------------------------------------------------


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.check_unique(_trial(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.check_foreign_keys(_trial(spark, data_dir))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.check_domain(_trial(spark, data_dir).counts)


# -- sheets ------------------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str):
    sheets = read_sheets(spark, data_dir)
    return sheets, ig.coerce_types(ig.csv_scan(sheets.rows))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.csv_scan(read_sheets(spark, data_dir).rows)


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.required_columns(read_sheets(spark, data_dir).files)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir)[1]


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, lines = _lines(spark, data_dir)
    return ig.dedupe_first(lines, sheets.files)


def load_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.load_projects(_lines(spark, data_dir)[1])


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, lines = _lines(spark, data_dir)
    return ig.load_patients(lines, sheets.files)


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, lines = _lines(spark, data_dir)
    return ig.load_samples(lines, sheets.files)


def load_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, lines = _lines(spark, data_dir)
    return ig.load_cell_counts(lines, sheets.files)


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, lines = _lines(spark, data_dir)
    return ig.key_lookup(lines, sheets.files)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.check_not_null(_lines(spark, data_dir)[1])


def sample_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.sample_conflicts(_lines(spark, data_dir)[1])


def patient_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets = read_sheets(spark, data_dir)
    return ql.patient_conflicts(ig.coerce_types(ig.scan_as_delivered(sheets.rows)), sheets.files)


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.label_profile(ig.csv_scan(read_sheets(spark, data_dir).rows))


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, lines = _lines(spark, data_dir)
    reasons = qr.line_reasons(lines, sheets.files).where(F.col("reason").isNotNull())
    return ql.file_validation(sheets.files, sheets.rows, reasons)


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the quarantine load into a fresh folder; returns the quarantine read back."""
    sheets = read_sheets(spark, data_dir)
    quarantine, _ = ld.quarantine_job(spark, sheets, fresh_output_dir(spark, "quarantine-load"))
    return quarantine


def loaded_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the sheets into a fresh folder and compares responders in the tables written there."""
    return ld.load_and_compare(spark, read_sheets(spark, data_dir), fresh_output_dir(spark, "load-and-compare"))


def load_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the sheets, publishes the analysis of the new tables and returns its comparison."""
    return ld.load_and_publish(spark, read_sheets(spark, data_dir), fresh_output_dir(spark, "load-and-publish"))


def load_later_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the first uploads, then the re-sent ones on top; returns the samples that these changed."""
    log = sl.SampleLog(spark, fresh_output_dir(spark, "sample-log"))
    log.load(read_sheets(spark, data_dir))
    return log.load(read_sheets(spark, data_dir, "resent_"))


def site_reupload_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.reupload_effect(read_sheets(spark, data_dir), read_sheets(spark, data_dir, "resent_"))


def sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the history into a fresh folder; returns it read back."""
    history = {"sample_history": hs.sample_history(read_sheets(spark, data_dir))}
    folder = store.write_version(spark, fresh_output_dir(spark, "sample-history"), history)
    return spark.read.parquet(f"{folder}/sample_history")


def project_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the CSV files of each project into a fresh folder; returns their records."""
    return ho.project_handover(spark, read_sheets(spark, data_dir), fresh_output_dir(spark, "handover"))


def copied_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rr.copied_counts(_trial(spark, data_dir))


def repair_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs the stored tables into a fresh folder; returns the rows that had to go."""
    names = ("trial_projects", "trial_patients", "trial_samples", "trial_counts")
    return rj.repair_stored_tables(spark, _trial(spark, data_dir), fresh_output_dir(spark, "repair"), names)


def site_correction_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one list per site into a fresh folder; returns all of them read back."""
    return cr.write_correction_lists(spark, read_sheets(spark, data_dir), fresh_output_dir(spark, "corrections"))


def sample_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, lines = _lines(spark, data_dir)
    return sf.sample_quality_trend(lines, sheets.files)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the full load into a fresh folder; returns the violations (none = written)."""
    sheets = read_sheets(spark, data_dir)
    violations, _ = ld.full_refresh(spark, sheets, fresh_output_dir(spark, "full-refresh"))
    return violations


def canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.canonicalize(ig.csv_scan(read_sheets(spark, data_dir).rows))


def reconstruct_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, lines = _lines(spark, data_dir)
    return rc.reconstruct_from_lines(lines, sheets.files)


def outer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return vf.roundtrip_diff(read_sheets(spark, data_dir))


def roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.roundtrip_summary(vf.roundtrip_diff(read_sheets(spark, data_dir)))


def mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.mismatch_rows(vf.roundtrip_diff(read_sheets(spark, data_dir)))


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the sheets into fresh tables and verifies what was written."""
    sheets, lines = _lines(spark, data_dir)
    built = vf.load_tables(spark, lines, sheets.files, fresh_output_dir(spark, "verify-tables"))
    verdict, _ = vf.verify_load(spark, sheets, built, fresh_output_dir(spark, "verify-load"))
    return verdict


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the accepted sheets into the stored tables, committing them to a fresh folder."""
    sheets, lines = _lines(spark, data_dir)
    return up.incremental_upsert(
        spark, _trial(spark, data_dir), lines, sheets.files, fresh_output_dir(spark, "upsert")
    )


def stored_vs_sheet_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, lines = _lines(spark, data_dir)
    return up.stored_vs_sheet_drift(_trial(spark, data_dir), lines, sheets.files)


# -- published results ---------------------------------------------------------------------


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = pb.publish_results(spark, _trial(spark, data_dir), fresh_output_dir(spark, "publish"))
    return counts


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return pb.csv_export(spark, _trial(spark, data_dir), fresh_output_dir(spark, "csv-export"))


def csv_export_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return pb.csv_export_by_type(spark, _trial(spark, data_dir), fresh_output_dir(spark, "csv-by-type"))


def result_scan(spark: SparkSession, data_dir: str, name: str = "summary_table") -> DataFrame:
    """Publishes the results to a fresh folder, then reads one of them back by name."""
    root = fresh_output_dir(spark, "results")
    pb.publish_results(spark, _trial(spark, data_dir), root)
    return rs.result_scan(spark, root, name)


def results_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the results to a fresh folder, then derives every view from them."""
    root = fresh_output_dir(spark, "results")
    pb.publish_results(spark, _trial(spark, data_dir), root)
    return vw.results_view_table(spark, root)


# -- streaming -----------------------------------------------------------------------------


def _stream(spark: SparkSession, data_dir: str) -> ss.SheetStream:
    root = fresh_output_dir(spark, "stream")
    stream = ss.SheetStream(
        spark,
        landing=f"{data_dir.rstrip('/')}/sheet_row[s].parquet",
        files_path=f"{data_dir.rstrip('/')}/sheet_files.parquet",
        store_root=f"{root}/store",
        checkpoint=f"{root}/checkpoint",
    )
    stream.run_available()
    return stream


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir).read("quarantine")


def stream_relative_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir).read("relative_frequency")


def stream_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir).read("response_stats")
