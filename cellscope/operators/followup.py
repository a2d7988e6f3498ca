"""How far cell percentages move from a patient's own baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.operators.cohorts import response_arms
from cellscope.operators.stats import assemble_comparison, comparison_parts
from cellscope.session import durable

TIME = "time_from_treatment_start"


def changes_from_baseline(cohort_rows: DataFrame) -> DataFrame:
    """(time, population, arm, percentage) of later visits, the percentage less the patient's baseline.

    The baseline is the mean of the patient's percentages of that population at time 0;
    patients without one give no rows. Changes are rounded to 9 decimals, so that equal
    changes tie. A window holds the visits of one patient.
    """
    patient = Window.partitionBy("project", "subject", "population")
    arms = response_arms(cohort_rows, extra_cols=["project", "subject", TIME])
    baseline = F.avg(F.when(F.col(TIME) == 0, F.col("percentage"))).over(patient)
    # Adding zero turns -0.0 into 0.0.
    change = F.round(F.col("percentage") - F.col("_baseline"), 9) + F.lit(0.0)
    return (
        arms.withColumn("_baseline", baseline)
        .where((F.col(TIME) > 0) & F.col("_baseline").isNotNull())
        .select(TIME, "population", "arm", change.alias("percentage"))
    )


def response_change_from_baseline(cohort_rows: DataFrame) -> DataFrame:
    """Responders against non-responders by their changes, per later visit and population.

    One correction for multiple testing covers all visits and populations.
    """
    changes = durable(changes_from_baseline(cohort_rows))
    tests = changes.select(TIME, "population").distinct()
    compared = assemble_comparison(tests, *comparison_parts(changes, [TIME]), [TIME])
    return compared.withColumnsRenamed(
        {c: c.replace("_pct", "_change") for c in compared.columns if c.endswith("_pct")}
    )
