"""Jobs on large tables: what their tasks hold in memory, and how often rows are moved."""

from __future__ import annotations

from itertools import takewhile

import pytest

from cohortlake.plans import assay_jobs, gold_jobs


def _compared_in_splits(df, table):
    """Whether rows of a table are aggregated before they are brought together, for each scan of it."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(lines) if "Scan" in line and f"{table}.parquet" in line]
    return [any("Aggregate" in line for line in takewhile(lambda x: "Exchange" not in x, reversed(lines[:i]))) for i in scans]


@pytest.mark.parametrize("job, table", [
    (assay_jobs.metabolon_matrix_long, "metabolon_cells"),
    (assay_jobs.olink_qc_summary, "olink_rows"),
    (assay_jobs.cohort_olink_values, "olink_rows"),
    (gold_jobs.curate_analyte_catalog, "olink_rows"),
    (gold_jobs.gold_documents, "olink_rows"),
])
def test_no_input_split_is_held_whole(spark, tables_dir, job, table):
    assert _compared_in_splits(job(spark, tables_dir), table) == [False]
