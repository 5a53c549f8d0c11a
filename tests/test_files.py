"""Metadata files at their paths, and file listings, on files the tests write."""

from __future__ import annotations

import json
import os

import pytest

from cohortlake.operators.documents import drop_null_attributes
from cohortlake.sources.documents import list_lake_files, read_text_files, scan_yaml_documents, write_yaml_documents


def test_yaml_documents_written_and_read_back(spark, scratch):
    docs = spark.createDataFrame(
        [("/2_silver/p/d/meta_dataset_a.yaml", json.dumps({"a": "2020-01-01", "1": {"x": None}, "l": ["u", "v"]})),
         ("/2_silver/p/meta_dataset_b.yaml", json.dumps({"k": "Åsa"}))],
        "path string, doc string",
    )
    want = {"/2_silver/p/d/meta_dataset_a.yaml": {"a": "2020-01-01", "1": {"x": None}, "l": ["u", "v"]},
            "/2_silver/p/meta_dataset_b.yaml": {"k": "Åsa"}}
    for root in (f"{scratch}/lake", f"file://{scratch}/lake_by_uri"):  # by a plain path and by a URI
        stored = write_yaml_documents(docs, root)
        assert {r["path"]: json.loads(r["doc"]) for r in scan_yaml_documents(stored).collect()} == want


def test_published_files_have_their_names_and_are_not_overwritten(spark, scratch):
    docs = spark.createDataFrame([("/2_silver/p/a+b ü.yaml", '{"k": "NA"}')], "path string, doc string")
    write_yaml_documents(docs, scratch)
    with open(f"{scratch}/2_silver/p/a+b ü.yaml", encoding="utf-8") as f:
        assert f.read().strip() == "k: NA"
    with pytest.raises(FileExistsError):
        write_yaml_documents(docs, scratch)


def test_text_files_are_found_and_read_whole(spark, scratch):
    os.makedirs(f"{scratch}/lake/p/d")
    for name, body in (("p/d/meta_dataset_a.yaml", "a: 1\nb: 2\n"), ("p/meta_dataset_b.yaml", "k: Åsa\n"), ("p/notes.txt", "no")):
        with open(f"{scratch}/lake/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
    got = {os.path.basename(r["path"]): r["body"] for r in read_text_files(spark, f"{scratch}/lake").collect()}
    assert got == {"meta_dataset_a.yaml": "a: 1\nb: 2\n", "meta_dataset_b.yaml": "k: Åsa\n"}
    listed = [os.path.basename(r["path"]) for r in list_lake_files(spark, f"{scratch}/lake", "dataset_a").collect()]
    assert listed == ["meta_dataset_a.yaml"]


def test_drop_null_attributes_per_group(spark):
    rows = spark.createDataFrame([("f1", "a", None), ("f1", None, None), ("f2", None, "z")], "path string, unit string, note string")
    got = sorted(((r["path"], tuple(sorted(r["attributes"].items()))) for r in drop_null_attributes(rows, "path", ["unit", "note"]).collect()), key=str)
    assert got == sorted([("f1", (("unit", None),)), ("f1", (("unit", "a"),)), ("f2", (("note", "z"),))], key=str)
