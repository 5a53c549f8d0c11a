"""Loading gold bulk files into the index tables as they land, each file exactly once.

Each micro-batch holds whole bulk files and replaces their partitions of the index
table, so a restart loads no file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import indices as idx
from cohortlake.plans.gold_jobs import _event_docs, gold_path
from cohortlake.session import run_folder
from cohortlake.sources.bulk import bulk_documents, bulk_records, write_bulk_ndjson
from cohortlake.sources.lake_tables import Lake


def run_index_stream(spark: SparkSession, source: str, root: str, settings: DataFrame, checkpoint: str,
                     files_per_batch: int = 16) -> None:
    """Load every bulk file now below ``source`` into the index table at ``root``, then stop.

    A batch that runs again after a stop replaces what it had loaded before.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        idx.load_documents(bulk_documents(batch), root, settings)

    records = bulk_records(spark.readStream.option("maxFilesPerTrigger", files_per_batch), source)
    q = records.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each dataset's event documents as gold bulk files, stream them into the index tables
    (stopping and restarting once), and return documents per event index."""
    lake = Lake(spark, tables_dir)
    settings = lake.index_settings.dropDuplicates().filter(F.col("kind") == "index_events")
    folder = run_folder(spark, "index_stream")
    docs = _event_docs(lake).alias("e").join(
        settings.alias("s"), (F.col("e.project") == F.col("s.project")) & F.col("e.dataset").eqNullSafe(F.col("s.dataset"))
    ).select("s.project", "s.dataset", "s.index_file", "s.index_id", "e.doc").withColumn("gold_path", gold_path())
    write_bulk_ndjson(docs, f"{folder}/landing", index_col="index_id", mode="overwrite", folder_col="gold_path")
    for _ in range(2):
        run_index_stream(spark, f"{folder}/landing", f"{folder}/indices", settings, f"{folder}/_checkpoint")
    return idx.index_counts(idx.read_indices(spark, f"{folder}/indices"), settings)
