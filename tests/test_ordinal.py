"""Row positions: same numbering as a plain window, under any partitioning, with null groups."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlake.operators.ordinal import cycle_labels, ordinal, zip_by_position


def test_ordinal_matches_window_under_repartitioning(spark):
    df = spark.range(0, 500).select(
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") % 3).cast("string")).alias("g"),
        ((F.col("id") * 37) % 1009).alias("k"),
    )
    want = {(r["g"], r["k"]): r["p"] for r in df.withColumn(
        "p", F.row_number().over(Window.partitionBy("g").orderBy("k"))).collect()}
    for parts in (1, 5, 13):
        got = {(r["g"], r["k"]): r["position"] for r in ordinal(df.repartition(parts), ["g"], ["k"], partitions=parts).collect()}
        assert got == want


def test_global_ordinal_and_zip(spark):
    left = spark.createDataFrame([(c,) for c in "dcba"], "x string")
    right = spark.createDataFrame([(i,) for i in (30, 10, 20)], "y int")
    z = zip_by_position(left, right, ["x"], ["y"]).select("x", "y").collect()
    assert sorted((r["x"], r["y"]) for r in z) == [("a", 10), ("b", 20), ("c", 30), ("d", None)]


def test_cycle_labels_restart_per_position(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 6)], "p int")
    got = [r["label"] for r in cycle_labels(df, ["case", "control"], "p").orderBy("p").collect()]
    assert got == ["case", "control", "case", "control", "case"]


def test_hot_group_is_numbered_across_slices(spark):
    # one group holds nine tenths of the rows; it must be split over several slices and still numbered 1..n
    df = spark.range(0, 2000).select(F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"), F.col("id").alias("k"))
    out = ordinal(df, ["g"], ["k"], partitions=6)
    hot = [r["position"] for r in out.filter(F.col("g") == "hot").orderBy("k").collect()]
    assert hot == list(range(1, 1801))
    slices = df.repartitionByRange(6, "g", "k").withColumn("s", F.spark_partition_id()).filter(F.col("g") == "hot").select("s").distinct().count()
    assert slices > 1
