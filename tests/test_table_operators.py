"""General table operators on small rows with answers worked out by hand."""

from __future__ import annotations

import pytest

from cohortlake.operators.tables import filter_keys, filter_study_samples, project_columns, stamp_lineage


@pytest.fixture(scope="module")
def samples(spark):
    rows = [("p1", "Block 1", 1.5, "x"), ("p2", "QC", 2.5, "y"), ("p3", None, 3.5, "z"), (None, "Block 2", 4.5, "w")]
    return spark.createDataFrame(rows, "subject_id string, `group.name` string, value double, note_tmp string")


def test_project_keeps_drops_renames_and_moves(samples):
    out = project_columns(samples, drop_suffix="_tmp", rename={"value": "npx"}, after={"subject_id": "group.name"})
    assert out.columns == ["group.name", "subject_id", "npx"]
    assert [tuple(r) for r in out.collect()][0] == ("Block 1", "p1", 1.5)
    assert project_columns(samples, keep=["value", "subject_id"], drop=["value"]).columns == ["subject_id"]


def test_lineage_is_stamped_from_a_name_or_the_scanned_file(spark, samples, tmp_path):
    row = stamp_lineage(samples, "/lake/a.csv", event_type="sample").first()
    assert (row["dataset.filename"], row["event_type"]) == ("/lake/a.csv", "sample")
    samples.select("subject_id").write.parquet(str(tmp_path / "t"))
    files = {r["dataset.filename"] for r in stamp_lineage(spark.read.parquet(str(tmp_path / "t"))).collect()}
    assert files and all(f.endswith(".parquet") and "/t/" in f for f in files)


def test_study_samples_leave_nulls_out_on_both_sides(samples):
    def ids(**how):
        return [r.subject_id for r in filter_study_samples(samples, "group.name", "Block", **how).collect()]

    assert ids() == ["p1", None]
    assert ids(negate=True) == ["p2"]


def test_keys_from_a_list_and_a_table_agree(spark, samples):
    keys = spark.createDataFrame([("p1",), ("p1",), ("p3",), (None,), ("p9",)], "id string")
    assert sorted(r.subject_id for r in filter_keys(samples, "subject_id", keys).collect()) == ["p1", "p3"]
    assert sorted(r.subject_id for r in filter_keys(samples, "subject_id", ["p1", "p3", "p9"]).collect()) == ["p1", "p3"]
