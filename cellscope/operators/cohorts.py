"""Cohort predicates and the cohort tables built from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.labels import fold_lower, fold_upper, strip
from cellscope.operators.frequencies import analysis_frame, relative_frequency, sample_dimension
from cellscope.schema import (
    BASELINE_SAMPLE_TYPES,
    MALE_SPELLINGS,
    POPULATIONS,
    RESPONSE_ARMS,
    RESPONSE_COHORT,
)
from cellscope.session import durable, held
from cellscope.sources.tables import TrialTables


def fold_labels(frame: DataFrame) -> DataFrame:
    """Lower-case condition, treatment, response and sex; upper-case sample_type.

    Full Unicode case mapping, no trimming: 'PBMC ' stays 'PBMC '.
    """
    return frame.withColumns(
        {
            "condition": fold_lower(F.col("condition")),
            "treatment": fold_lower(F.col("treatment")),
            "response": fold_lower(F.col("response")),
            "sex": fold_lower(F.col("sex")),
            "sample_type": fold_upper(F.col("sample_type")),
        }
    )


def response_predicate(
    condition: str = RESPONSE_COHORT["condition"],
    treatment: str | None = RESPONSE_COHORT["treatment"],
    sample_type: str = RESPONSE_COHORT["sample_type"],
    arms: Sequence[str] = RESPONSE_ARMS,
) -> Column:
    """Folded condition, treatment and sample type match exactly; response is one of ``arms``.

    With ``treatment=None`` every treatment that is given matches.
    """
    treated = F.col("treatment").isNotNull() if treatment is None else fold_lower(F.col("treatment")) == treatment
    return (
        (fold_lower(F.col("condition")) == condition)
        & treated
        & (fold_upper(F.col("sample_type")) == sample_type)
        & fold_lower(F.col("response")).isin(*arms)
    )


def response_cohort_rows(tables: TrialTables, predicate: Column | None = None) -> DataFrame:
    """Relative-frequency rows of the response cohort, all time points, response folded.

    The predicate is applied to samples before their counts are joined, and the
    per-sample totals only ever see cohort samples (a sample is wholly in or out).
    """
    rows = relative_frequency(tables, predicate if predicate is not None else response_predicate())
    return rows.withColumn("response", fold_lower(F.col("response")))


def response_cohort(tables: TrialTables) -> DataFrame:
    return response_cohort_rows(tables).select(
        "cell_count_id", "sample", "population", "percentage", "response", "time_from_treatment_start"
    )


def response_arms(
    cohort_rows: DataFrame,
    populations: Sequence[str] = POPULATIONS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per cohort value: (population, arm, percentage); missing percentages dropped."""
    return cohort_rows.where(
        F.col("population").isin(*populations) & F.col("percentage").isNotNull()
    ).select("cell_count_id", *extra_cols, "population", F.col("response").alias("arm"), "percentage")


def baseline_predicate(
    sample_types: Sequence[str] = BASELINE_SAMPLE_TYPES,
    condition: str = RESPONSE_COHORT["condition"],
    treatment: str = RESPONSE_COHORT["treatment"],
) -> Column:
    return (
        (fold_lower(F.col("condition")) == condition)
        & (fold_lower(F.col("treatment")) == treatment)
        & (F.col("time_from_treatment_start") == 0)
        & fold_upper(F.col("sample_type")).isin(*sample_types)
    )


def cohort_name() -> Column:
    """The folded sample type used to name a baseline cohort: 'pbmc' or 'wb'."""
    return fold_lower(fold_upper(F.col("sample_type")))


def baseline_samples(tables: TrialTables, sample_types: Sequence[str] = BASELINE_SAMPLE_TYPES) -> DataFrame:
    """Baseline samples (time 0, melanoma, miraclib) that have count rows, with their cohort."""
    dim = sample_dimension(tables, baseline_predicate(sample_types))
    with_counts = dim.join(
        tables.counts.select(F.col("sample_id").alias("sample")), "sample", "left_semi"
    )
    return with_counts.withColumn("cohort", cohort_name())


def baseline_cohort(tables: TrialTables) -> DataFrame:
    return baseline_samples(tables).select(
        "cohort", "sample", "project", "subject", "response", "sample_type"
    )


def male_responder_predicate(sexes: Sequence[str] = MALE_SPELLINGS) -> Column:
    """Baseline male melanoma responder PBMC samples, of any treatment."""
    return (
        (fold_lower(F.col("condition")) == RESPONSE_COHORT["condition"])
        & fold_lower(F.col("sex")).isin(*sexes)
        & (fold_lower(F.col("response")) == "yes")
        & (F.col("time_from_treatment_start") == 0)
        & (fold_lower(F.col("sample_type")) == "pbmc")
    )


def male_responder_cohort(tables: TrialTables, population: str = "b_cell") -> DataFrame:
    frame = analysis_frame(tables, male_responder_predicate())
    return frame.where(F.col("population") == population).select(
        "cell_count_id", "sample", "treatment", "count"
    )


def avg_b_cell(tables: TrialTables) -> DataFrame:
    """Mean raw B-cell count over the male responder cohort; NULL when it is empty."""
    return male_responder_cohort(tables).agg(F.avg("count").cast("double").alias("avg_b_cell"))


def cohort_size_by_group(tables: TrialTables) -> DataFrame:
    """Cohort samples and patients per folded treatment, sample type, time point and response."""
    predicate = (fold_lower(F.col("condition")) == RESPONSE_COHORT["condition"]) & fold_lower(
        F.col("response")
    ).isin(*RESPONSE_ARMS)
    dim = sample_dimension(tables, predicate).join(
        tables.counts.select(F.col("sample_id").alias("sample")), "sample", "left_semi"
    )
    folded = fold_labels(dim)
    return folded.groupBy("treatment", "sample_type", "time_from_treatment_start", "response").agg(
        F.count_distinct("sample").alias("n_samples"),
        F.count_distinct(F.struct("project", "subject")).alias("n_patients"),
    )


def approx_subject_counts(tables: TrialTables, lg_config_k: int = 14, exact_below: int = 100) -> DataFrame:
    """Estimated distinct subject codes per (project, baseline cohort) from HLL sketches.

    With 2^14 buckets the relative error is about 0.8%. Groups that the sketch puts below
    twice ``exact_below`` are counted exactly: few subjects, so few codes are shuffled.
    """
    group = ["project", "cohort"]
    cohort = durable(baseline_samples(tables).select(*group, "subject"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("subject"), lg_config_k))
    estimates = held(cohort.groupBy(*group).agg(estimate.alias("estimate")))
    small = estimates.where(F.col("estimate") < 2 * exact_below).select(*group)
    counted = cohort.join(small, group, "left_semi").groupBy(*group).agg(F.count_distinct("subject").alias("exact"))
    return estimates.join(counted, group, "left").select(*group, F.coalesce("exact", "estimate").alias("n_subjects"))


def treatment_cohort_rows(tables: TrialTables) -> DataFrame:
    """Response-cohort rows of every treatment, with the treatment folded to lower case."""
    rows = response_cohort_rows(tables, response_predicate(treatment=None))
    return rows.withColumn("treatment", fold_lower(F.col("treatment")))


def _label_rules(label: Callable[[str], Column]) -> list[tuple[str, Column]]:
    """The response cohort's rules in the order in which attrition is counted."""
    return [
        ("condition", fold_lower(label("condition")) == RESPONSE_COHORT["condition"]),
        ("treatment", fold_lower(label("treatment")) == RESPONSE_COHORT["treatment"]),
        ("sample_type", fold_upper(label("sample_type")) == RESPONSE_COHORT["sample_type"]),
        ("response", fold_lower(label("response")).isin(*RESPONSE_ARMS)),
    ]


def cohort_attrition(tables: TrialTables) -> DataFrame:
    """Samples and patients left after each rule of the response cohort.

    ``n_dropped`` samples go at a step; ``n_white_space`` of them would have stayed without
    white space around their label. The last step drops samples that have no percentage.
    Samples are first counted per patient, so no step needs a distinct count of its own.
    """
    counted = F.col("population").isin(*POPULATIONS) & F.col("count").isNotNull()
    values = tables.counts.groupBy(F.col("sample_id").alias("sample")).agg(
        (F.bool_or(counted) & (F.sum("count") != 0)).alias("_has_percentage")
    )
    samples = sample_dimension(tables).join(values, "sample")
    rules = [*_label_rules(F.col), ("percentage", F.col("_has_percentage"))]
    steps = ["all", *[name for name, _ in rules]]
    lost_at, last = F.lit(len(steps)), len(steps) - 1
    for i in range(last, 0, -1):
        lost_at = F.when(F.coalesce(rules[i - 1][1], F.lit(False)), lost_at).otherwise(F.lit(i))
    stray = F.lit(False)
    for i, (_, passes) in enumerate(_label_rules(lambda name: strip(F.col(name))), start=1):
        stray = stray | ((F.col("_lost_at") == i) & F.coalesce(passes, F.lit(False)))
    patients = (
        samples.withColumn("_lost_at", lost_at)
        .withColumn("_stray", stray)
        .groupBy("project", "subject")
        .agg(
            *[F.count_if(F.col("_lost_at") > i).alias(f"kept_{i}") for i in range(len(steps))],
            *[F.count_if((F.col("_lost_at") == i) & F.col("_stray")).alias(f"stray_{i}") for i in range(len(steps))],
        )
    )
    totals = patients.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in patients.columns if c.startswith(("kept_", "stray_"))],
        *[F.count_if(F.col(f"kept_{i}") > 0).alias(f"patients_{i}") for i in range(len(steps))],
    )
    rows = [
        F.struct(
            F.lit(i + 1).cast("long").alias("step_no"),
            F.lit(step).alias("step"),
            F.col(f"kept_{i}").alias("n_samples"),
            F.col(f"patients_{i}").alias("n_patients"),
            (F.col(f"kept_{max(i - 1, 0)}") - F.col(f"kept_{i}")).alias("n_dropped"),
            F.col(f"stray_{i}").alias("n_white_space"),
        )
        for i, step in enumerate(steps)
    ]
    return totals.select(F.inline(F.array(*rows)))
