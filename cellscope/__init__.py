"""cellscope: immune-cell count analytics for clinical trials on Spark.

The package loads wide cell-count sheets into project, patient, sample and
count tables, computes per-sample relative frequencies, compares responder and
non-responder cohorts (Mann-Whitney U, Benjamini-Hochberg), extracts baseline
cohorts, reconciles stored tables with their source and publishes the results.
Every operator is a function from DataFrames to DataFrames.
"""

from cellscope.schema import INPUT_COLUMNS, POPULATIONS

__all__ = ["INPUT_COLUMNS", "POPULATIONS"]
