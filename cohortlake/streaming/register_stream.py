"""Keeping the current register up to date as delivery files land (Structured Streaming).

Each micro-batch of delivery lines is merged into the current register table
by ``pat_code`` (latest ``file_mtime``, then larger ``source_file``, then
larger ``line_no``). A batch replaces only the parts of the table that hold its
visits. Running it again after a stop gives the same table, since the latest line
of a visit wins. Progress is kept in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans.register_jobs import merge_register, read_register
from cohortlake.session import run_folder
from cohortlake.streaming.batches import read_table_stream

CURRENT_COLUMNS = ("pat_code", "subject_id", "delproj", "pdatum", "q_date", "weight", "height", "source_file", "line_no")


def run_register_stream(spark: SparkSession, tables_dir: str, root: str, checkpoint: str, files_per_batch: int | None = None,
                table_name: str = "register_rows") -> None:
    """Process every delivery file now in ``source`` into the current register at ``root``, then stop."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_register(batch, root)

    stream = read_table_stream(spark, tables_dir, table_name, files_per_batch)
    q = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_register_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the register deliveries into the current register, stop, restart, and return the final table."""
    folder = run_folder(spark, "register_stream")
    for _ in range(2):
        run_register_stream(spark, tables_dir, f"{folder}/current", f"{folder}/_checkpoint")
    return read_register(spark, f"{folder}/current").select(*CURRENT_COLUMNS)

