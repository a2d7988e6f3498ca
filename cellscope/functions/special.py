"""Special functions evaluated on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def erfc(col: Column) -> Column:
    """Complementary error function, NULL for NULL input.

    Spark has no built-in erfc; the commons-math implementation shipped with
    Spark is called through ``reflect``. It must not see NULL, hence the guard.
    """
    value = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        col.cast("double"),
    ).cast("double")
    return F.when(col.isNotNull(), value)
