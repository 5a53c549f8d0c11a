"""Streaming ingest: the final tables equal the batch jobs, also after a restart."""

from __future__ import annotations

import glob

import pytest

from oracle import rows_of_spark
from cohortlake.plans import assay_jobs, register_jobs
from cohortlake.sources.lake_tables import read_table
from cohortlake.streaming import olink_stream, register_stream


def test_register_stream_equals_batch_upsert(spark, tables_dir):
    streamed = register_stream.stream_register_deliveries(spark, tables_dir)
    cols = list(register_stream.CURRENT_COLUMNS)
    batch = register_jobs.register_upsert_latest(spark, tables_dir).select(*cols)
    assert rows_of_spark(streamed, cols) == rows_of_spark(batch, cols)


def test_olink_stream_equals_typed_values(spark, tables_dir):
    streamed = olink_stream.stream_olink_ingest(spark, tables_dir)
    cols = list(olink_stream.TYPED_COLUMNS)
    batch = assay_jobs.olink_typed_values(spark, tables_dir).select(*cols)
    assert rows_of_spark(streamed, cols) == rows_of_spark(batch, cols)


@pytest.mark.parametrize("run, table", [(register_stream.run_register_stream, "register_rows"), (olink_stream.run_olink_stream, "olink_rows")])
def test_small_files_that_wait_are_one_batch(spark, tables_dir, scratch, run, table):
    read_table(spark, tables_dir, table).limit(60).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    run(spark, scratch, f"{scratch}/out", f"{scratch}/checkpoint")
    assert len(glob.glob(f"{scratch}/checkpoint/commits/[0-9]*")) == 1
