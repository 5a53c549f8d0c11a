"""Ingesting protein-panel export lines as they arrive into a typed measurement table, exactly once.

The typed table is partitioned by ``source_file``. Each micro-batch is typed,
de-duplicated on ``(source_file, line_no)`` within itself, and then against the
lines already stored for the files it touches only (a partition-pruned read),
so a repeated line is kept once even when its copies arrive in different
batches, without keeping every key in streaming state.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.assays import olink_typed
from cohortlake.session import run_folder
from cohortlake.streaming.batches import already_done, mark_done, read_table_stream

TYPED_COLUMNS = ("source_file", "line_no", "SampleID", "OlinkID", "npx", "lod", "missing_freq", "is_control")


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def append_new_lines(batch: DataFrame, table: str) -> None:
    """Type a batch of raw lines and append the lines not yet stored."""
    spark = batch.sparkSession
    typed = olink_typed(batch)
    stored = _stored(spark, table)
    if stored is not None:
        files = [r["source_file"] for r in batch.select("source_file").distinct().collect()]
        seen = stored.filter(F.col("source_file").isin(files)).select("source_file", "line_no")
        typed = typed.join(seen, ["source_file", "line_no"], "left_anti")
    typed.write.mode("append").partitionBy("source_file").parquet(table)


def run_olink_stream(spark: SparkSession, tables_dir: str, root: str, checkpoint: str, files_per_batch: int | None = None,
                table_name: str = "olink_rows") -> None:
    """Ingest every export file now in ``source`` into ``<root>/typed``, then stop."""
    table = f"{root}/typed"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        if already_done(spark, root, batch_id):
            return
        append_new_lines(batch, table)
        mark_done(spark, root, batch_id)

    stream = read_table_stream(spark, tables_dir, table_name, files_per_batch)
    q = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_olink_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the protein lines into the typed table, stop, restart, and return the final table."""
    folder = run_folder(spark, "olink_stream")
    for _ in range(2):
        run_olink_stream(spark, tables_dir, folder, f"{folder}/_checkpoint")
    return spark.read.parquet(f"{folder}/typed").select(*TYPED_COLUMNS)
