"""Ordered numbering and running totals spread over many tasks.

A window with no PARTITION BY, or one partitioned by a handful of groups,
runs in one task per group. These helpers instead range-partition the rows on
(group, order) so that every task holds one contiguous slice, compute slice-local
running sums with an ordinary window, and add the totals of the earlier slices
of the same group. The offsets table has one row per (slice, group) touched, so
its size is bounded by slices + groups, never by the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.session import held, saved

_SLICE = "_slice"


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    weights: dict[str, str | Column],
    num_slices: int | None = None,
    with_group_totals: bool = False,
) -> DataFrame:
    """Add inclusive running sums of ``weights`` within each group, in ``order_cols`` order.

    ``order_cols`` must be unique within a group (collapse ties first). Each output
    column ``name`` holds the sum of its weight over the rows of the same group
    that sort at or before this row. With ``with_group_totals`` a column
    ``{name}_total`` holds the group's grand total as well.
    """
    spark = df.sparkSession
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group_cols)
    order = _as_columns(order_cols)
    weight_exprs = {
        name: (F.col(w) if isinstance(w, str) else w).cast("long") for name, w in weights.items()
    }
    base = df.select("*", *[expr.alias(f"_w_{name}") for name, expr in weight_exprs.items()])
    sliced = base.repartitionByRange(slices, *[F.col(g) for g in group], *order).withColumn(
        _SLICE, F.spark_partition_id()
    )
    running = (
        Window.partitionBy(_SLICE, *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = Window.partitionBy(_SLICE, *group)
    local = sliced.select(
        "*",
        *[F.sum(f"_w_{name}").over(running).alias(f"_loc_{name}") for name in weight_exprs],
        *[F.sum(f"_w_{name}").over(whole).alias(f"_tot_{name}") for name in weight_exprs],
    )
    # The slice numbers must mean the same rows in both uses below.
    local = saved(local)

    per_slice = local.groupBy(_SLICE, *group).agg(
        *[F.first(f"_tot_{name}").alias(f"_tot_{name}") for name in weight_exprs]
    )
    earlier = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*group)
    offsets = per_slice.select(
        _SLICE,
        *group,
        *[
            F.coalesce(F.sum(f"_tot_{name}").over(earlier), F.lit(0)).alias(f"_off_{name}")
            for name in weight_exprs
        ],
        *[F.sum(f"_tot_{name}").over(everything).alias(f"_all_{name}") for name in weight_exprs],
    )
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in [_SLICE, *group]})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group]  # NULL is a group too
    joined = local.join(offsets, [F.col(_SLICE) == F.col(f"_of_{_SLICE}"), *same])
    outputs = [(F.col(f"_off_{name}") + F.col(f"_loc_{name}")).alias(name) for name in weight_exprs]
    if with_group_totals:
        outputs += [F.col(f"_all_{name}").alias(f"{name}_total") for name in weight_exprs]
    keep = [c for c in df.columns]
    return joined.select(*keep, *outputs)


def with_row_before(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row before in the same group, NULL for a group's first row.

    ``order_cols`` must be unique within a group. Rows are sorted into slices, so a group of
    any size is spread over many tasks; a slice's first row looks at the last one before it.
    """
    group, order = list(group_cols), [*group_cols, *order_cols]
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = saved(df.repartitionByRange(slices, *order).withColumn(_SLICE, F.spark_partition_id()))
    in_slice = Window.partitionBy(_SLICE, *group).orderBy(*order_cols)
    last = F.struct(*group, value)
    ends = placed.groupBy(_SLICE).agg(F.max_by(last, F.struct(*order)).alias("_end"))
    # One row per slice; empty slices have none.
    ends = ends.select(_SLICE, F.lag("_end").over(Window.orderBy(_SLICE)).alias("_end"))
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_end.{c}"))
    before = F.when(F.row_number().over(in_slice) > 1, F.lag(value).over(in_slice)).when(
        F.col("_end").isNotNull() & same, F.col(f"_end.{value}")
    )
    return placed.join(ends, _SLICE).select(*df.columns, before.alias(name))


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    name: str,
    group_cols: Sequence[str] = (),
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order_cols`` order (within ``group_cols``).

    The order must be unique; the numbering then has no gaps or repeats.
    """
    if group_cols:
        return running_totals(df, group_cols, order_cols, {name: F.lit(1)}, num_slices)
    # Sorted slices number their own rows; only the slice sizes are needed besides.
    order = _as_columns(order_cols)
    slices = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = saved(
        df.repartitionByRange(slices, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    )
    return number_placed(placed, "_at", name).select(*df.columns, name)


def number_placed(placed: DataFrame, at: str, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... to rows kept in sorted slices, where ``at`` was their monotonically_increasing_id."""
    # It holds the slice above bit 33 and the row in the slice below.
    placed = placed.withColumn(_SLICE, F.shiftright(at, 33))
    earlier = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(_SLICE, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    row = F.col(at).bitwiseAND(F.lit((1 << 33) - 1))
    # One row per slice: as a local table it is broadcast, and the numbered rows stay where they are.
    return placed.join(held(offsets), _SLICE).withColumn(name, F.col("_before") + row + 1).drop(_SLICE, "_before")


def dense_ids(
    df: DataFrame, key_cols: Sequence[str], name: str, num_slices: int | None = None
) -> DataFrame:
    """Distinct ``key_cols`` values numbered 1, 2, ... in ascending (binary) order."""
    distinct = df.select(*key_cols).distinct()
    return number_rows(distinct, list(key_cols), name, num_slices=num_slices)


def _starts(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Which rows differ from the row before in any of ``columns``; NULL equals NULL."""
    new = np.zeros(len(table), dtype=bool)
    new[:1] = True
    for name in columns:
        column = table[name].combine_chunks()
        before, after = column[:-1], column[1:]
        differ = pc.or_(pc.fill_null(pc.not_equal(before, after), False), pc.xor(before.is_null(), after.is_null()))
        new[1:] |= differ.to_numpy(zero_copy_only=False)
    return new


def _collapsed(batches: Iterator[pa.RecordBatch], keys: list[str], counts: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per distinct key in each batch, its counts summed."""
    for batch in batches:
        summed = pa.Table.from_batches([batch]).group_by(keys, use_threads=False).aggregate([(c, "sum") for c in counts])
        yield from summed.select([*keys, *[f"{c}_sum" for c in counts]]).rename_columns([*keys, *counts]).to_batches()


def _running(
    batches: Iterator[pa.RecordBatch], group: list[str], value: str, counts: list[str], slice_no: int
) -> Iterator[pa.RecordBatch]:
    """Sorted rows with equal ones merged, each with the counts of its group up to it."""
    keys = [*group, value]
    held, before = None, np.zeros(len(counts), np.int64)

    def finished(rows: pa.Table, own: np.ndarray, running: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = {c: own[:, i] for i, c in enumerate(counts)} | {f"cum_{c}": running[:, i] for i, c in enumerate(counts)}
        table = rows.select(keys)
        for name, column in columns.items():
            table = table.append_column(name, pa.array(column, pa.int64()))
        yield from table.append_column(_SLICE, pa.array(np.full(len(rows), slice_no, np.int32))).to_batches()

    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not len(table):
            continue
        new_group = _starts(table, group)
        starts = np.flatnonzero(new_group | _starts(table, [value]))
        own = np.add.reduceat(np.column_stack([table[c].to_numpy() for c in counts]), starts, axis=0)
        running = own.cumsum(axis=0)
        opens = np.maximum.accumulate(np.where(new_group[starts], np.arange(len(starts)), 0))
        earlier = running[opens] - own[opens]
        earlier[opens == 0] -= before
        running -= earlier
        # The next batch may go on with the last value.
        yield from finished(table.take(starts[:-1]), own[:-1], running[:-1])
        last = table.slice(int(starts[-1]), 1).select(keys)
        for i, c in enumerate(counts):
            last = last.append_column(table.schema.field(c), pa.array([own[-1, i]], table.schema.field(c).type))
        held, before = last, running[-1] - own[-1]
    if held is not None:
        own = np.column_stack([held[c].to_numpy() for c in counts])
        yield from finished(held, own, own + before)


def running_counts(
    df: DataFrame, group_cols: Sequence[str], value: str, counts: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """One row per (group, distinct value) with summed and running ``counts``, in order of ``value``.

    Adds ``cum_{count}``, which includes the row itself, and ``cum_{count}_total``, the
    group's sum. The rows are shuffled once: copies of a value are merged where they are
    read, the rest is sorted into slices, and one pass over each slice takes the running
    sums. Only the totals of earlier slices are added afterwards.
    """
    group, counts = list(group_cols), list(counts)
    slices = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(*group, value, *[F.col(c).cast("long").alias(c) for c in counts])
    kinds = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields}
    merged = rows.mapInArrow(lambda batches: _collapsed(batches, [*group, value], counts), ", ".join(kinds.values()))
    ordered = merged.repartitionByRange(slices, *group, value).sortWithinPartitions(*group, value)

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _running(batches, group, value, counts, TaskContext.get().partitionId())

    sums = [f"cum_{c} long" for c in counts]
    local = saved(ordered.mapInArrow(running, ", ".join([*kinds.values(), *sums, f"{_SLICE} int"])))

    per_slice = local.groupBy(_SLICE, *group).agg(*[F.sum(c).alias(c) for c in counts])
    earlier = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        F.col(_SLICE).alias(f"_of_{_SLICE}"),
        *[F.col(g).alias(f"_of_{g}") for g in group],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_off_{c}") for c in counts],
        *[F.sum(c).over(Window.partitionBy(*group)).alias(f"cum_{c}_total") for c in counts],
    )
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [_SLICE, *group]]
    return local.join(held(offsets), same).select(
        *group,
        value,
        *counts,
        *[(F.col(f"cum_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in counts],
        *[f"cum_{c}_total" for c in counts],
    )
