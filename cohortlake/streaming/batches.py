"""Exactly-once bookkeeping for ``foreachBatch`` sinks: a small table of committed batch ids."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def already_done(spark: SparkSession, root: str, batch_id: int) -> bool:
    """True when ``batch_id`` was committed to the table at ``root``."""
    try:
        done = spark.read.parquet(f"{root}/_batches")
    except AnalysisException:
        return False
    return done.filter(F.col("batch_id") == batch_id).limit(1).count() > 0


def mark_done(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record ``batch_id`` as committed, after its data is written."""
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{root}/_batches")


#: Files that wait are taken together up to this size, so that the work of starting and merging batches grows with their data.
BATCH_BYTES = 512 * 1024**2


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None):
    """A lake table ``<tables_dir>/<name>.parquet`` as a streaming source.

    A table stored as a folder of part files is watched as that folder; a
    table stored as one file is watched through its parent folder with a
    name filter, since the file source needs a folder to watch. A batch takes
    ``BATCH_BYTES`` of files, or ``files_per_batch`` of them.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    single = any(f.rstrip("/").endswith(f"/{name}.parquet") for f in batch.inputFiles())
    size = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    reader = spark.readStream.schema(batch.schema).options(**size)
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
