"""Reading the lake's tables.

Every table is a Parquet dataset ``<tables_dir>/<name>.parquet``. Reads are
lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The lake's tables, as delivered.
LAKE_TABLES = (
    "individuals",
    "register_rows",
    "sample_events",
    "olink_rows",
    "metabolon_samples",
    "metabolon_cells",
    "analyte_annotations",
    "meta_files",
    "lake_datasets",
    "index_settings",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One lake table as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Lake:
    """Lazy access to the tables of one lake folder: ``Lake(spark, d).sample_events``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.tables_dir, name)
        return self._tables[name]


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table and return it read back, so later steps start from the stored copy."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Rows of a raw table that one task can hold and sort.
ROWS_PER_TASK = 2_000_000


def brought_together(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal values in one task, and no more than about ``ROWS_PER_TASK`` rows in each.

    Without columns, the rows are dealt out evenly.

    Left to itself, Spark sizes tasks by compressed bytes, and repetitive text takes
    many times as much memory.
    """
    n_tasks = max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // ROWS_PER_TASK)
    return df.repartition(n_tasks, *columns)


def replace_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write rows to a partitioned Parquet table, replacing only the partitions that they are in.

    Spark writes the new files beside the table and swaps the partitions when all are
    written, so a job that stops before leaves the table as it was. Writing the same
    rows again changes nothing.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)
