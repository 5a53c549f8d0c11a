"""Row positions without a single-task window.

Several lake steps depend on row order: study-sample ids are used in file
order, sample events pair the k-th member with the k-th sample id, labels
cycle along rows. A window partitioned only by file (or not partitioned at
all) sends a whole file, or the whole table, through one task. ``ordinal``
numbers rows in a distributed way instead:

1. range-partition on (group, order), so each task holds a contiguous slice;
2. number rows inside each (task, group) slice, a bounded window;
3. add the number of rows of the same group in earlier slices, found from a
   table of slice sizes that has at most one row per (slice, group).

The sliced and locally numbered rows are checkpointed into the shared work
folder before the slice sizes are taken: range boundaries come from a sample,
and a second evaluation of an input that was itself shuffled could draw other
boundaries. The order columns must be unique within a group, so the
numbering is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import qcol
from cohortlake.session import cut_lineage


def ordinal(df: DataFrame, group: tuple[str, ...] | list[str], order: tuple[str, ...] | list[str],
            name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group by ``order`` (ascending), with no gaps."""
    group, order = list(group), list(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [qcol(c) for c in (*group, *order)]
    sliced = df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id())
    local = cut_lineage(sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *[qcol(c) for c in group]).orderBy(*[qcol(c) for c in order]))
    ))
    sizes = local.groupBy("_slice", *[qcol(c) for c in group]).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*[qcol(c) for c in group]).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.select(F.col("_slice").alias("_os"), *[qcol(c).alias(f"_og{i}") for i, c in enumerate(group)], "_offset")
    cond = local["_slice"] == offsets["_os"]
    for i, c in enumerate(group):
        cond = cond & local[c].eqNullSafe(offsets[f"_og{i}"])
    joined = local.join(offsets, cond, "inner").drop("_os", *[f"_og{i}" for i in range(len(group))])
    return joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop("_slice", "_local", "_offset")


def zip_by_position(left: DataFrame, right: DataFrame, left_order: list[str], right_order: list[str],
                    by: list[str] | tuple[str, ...] = (), offset: int = 0, how: str = "left") -> DataFrame:
    """Pair row k of ``left`` with row k + offset of ``right`` (within ``by`` groups)."""
    lo = ordinal(left, by, left_order, "_k")
    ro = ordinal(right, by, right_order, "_k").withColumn("_k", F.col("_k") - F.lit(offset))
    return lo.join(ro, on=[*by, "_k"], how=how)


def cycle_labels(df: DataFrame, labels: list[str], position_col: str, name: str = "label") -> DataFrame:
    """Repeat ``labels`` along positions 1, 2, ...: position p gets labels[(p - 1) % n]."""
    arr = F.array(*[F.lit(x) for x in labels])
    return df.withColumn(name, F.element_at(arr, ((F.col(position_col) - 1) % len(labels) + 1).cast("int")))
