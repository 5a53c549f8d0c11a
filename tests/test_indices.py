"""Index tables: loading twice adds nothing, refreshes and deletes replace only the partitions they change."""

from __future__ import annotations

import glob
import logging

from pyspark.sql import functions as F

from cohortlake.operators import indices as idx


def settings_df(spark, rows):
    return spark.createDataFrame(rows, "project string, dataset string, kind string, index_file string, index_id string, index_mapping_template string")


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "_index string, doc string, source_file string")


def files_of(root, index):
    return set(glob.glob(f"{root}/_index={index}/*/part-*"))


def test_load_counts_each_file_once_and_lists_empty_indices(spark, scratch, caplog):
    settings = settings_df(spark, [("p", "d", "index_events", "e.ndjson", "ev", "mapping_events.json"),
                                   ("p", "d", "index_analytes", "a.ndjson", "an", None)])
    docs = docs_df(spark, [("ev", '{"case_control":"case"}', "/g/1"), ("ev", '{"case_control":"control"}', "/g/1"),
                           ("ev", '{"case_control":null}', "/g/2")])
    root = f"{scratch}/indices"
    with caplog.at_level(logging.WARNING):
        idx.load_documents(docs, root, settings)
    assert "an" in caplog.text and "ev" not in caplog.messages[0].split(": ")[1]
    stored = idx.load_documents(docs.where("source_file = '/g/1'"), root, settings)
    counts = {r["index_id"]: (r["n_docs"], r["n_files"], r["mapped"]) for r in idx.index_counts(stored, settings).collect()}
    assert counts == {"ev": (3, 1, True), "an": (0, 1, False)}
    assert stored.select("_id").distinct().count() == 3
    assert {r[0] for r in stored.select(idx.field("case_control")).collect()} == {"case", "control", None}


def test_refresh_twice_and_other_indices_keep_documents(spark, scratch):
    root = f"{scratch}/indices"
    old = settings_df(spark, [("p", None, "k", "o.ndjson", "old", None), ("p", None, "k", "e.ndjson", "ev", None)])
    idx.load_documents(docs_df(spark, [("old", "{}", "/o/1"), ("ev", "{}", "/e/1")]), root, old)
    before = files_of(root, "old")
    now = settings_df(spark, [("p", None, "k", "e.ndjson", "ev", None)])
    fresh = docs_df(spark, [("ev", '{"a":1}', "/e/2"), ("ev", '{"a":2}', "/e/2")])
    idx.refresh_documents(fresh, root, now)
    stored = idx.refresh_documents(fresh, root, now)
    got = {r["_index"]: r["n"] for r in stored.groupBy("_index").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"old": 1, "ev": 2}
    assert files_of(root, "old") == before


def test_refresh_of_a_new_table(spark, scratch):
    settings = settings_df(spark, [("p", None, "k", "e.ndjson", "7", None)])
    stored = idx.refresh_documents(docs_df(spark, [("7", "{}", "/e/2")]), f"{scratch}/indices", settings)
    assert [r["_index"] for r in stored.collect()] == ["7"]


def test_delete_by_query_keeps_emptied_index(spark, scratch):
    root = f"{scratch}/indices"
    s = settings_df(spark, [("p", i, "index_events", "e.ndjson", i, None) for i in "abc"])
    docs = docs_df(spark, [("a", '{"case_control":"control"}', "/a"), ("a", '{"case_control":null}', "/a"),
                           ("b", '{"case_control":"control"}', "/b"), ("c", '{"case_control":"case"}', "/c"), ("c", '{"case_control":"control"}', "/d")])
    idx.load_documents(docs, root, s)
    kept_file = {f for f in files_of(root, "c") if spark.read.schema("_id string, doc variant").parquet(f).where(idx.field("case_control") == "case").count()}
    control = idx.field("case_control") == "control"
    got = {r["index_id"]: (r["n_before"], r["n_deleted"], r["n_after"]) for r in idx.delete_by_query(spark, root, control, s.select("index_id")).collect()}
    assert got == {"a": (2, 1, 1), "b": (1, 1, 0), "c": (2, 1, 1)}
    assert len(kept_file) == 1 and kept_file <= files_of(root, "c")
    stored = idx.read_indices(spark, root)
    assert {r["index_id"]: r["n_docs"] for r in idx.index_counts(stored, s).collect()} == {"a": 1, "b": 0, "c": 1}
    assert {r["n_deleted"] for r in idx.delete_by_query(spark, root, control).collect()} == {0}
    ids = stored.where("_index = 'c'").select("_id")
    assert {r["n_deleted"] for r in idx.delete_by_query(spark, root, ids).collect()} == {0, 1}
    assert {r["n_after"] for r in idx.delete_by_query(spark, root, None).collect()} == {0}


def test_resolve_settings_is_null_safe_on_dataset(spark):
    s = settings_df(spark, [("register", None, "index_health_events", "h.ndjson", "reg-h", "mapping_events.json"),
                            ("x1", "d1", "index_events", "h.ndjson", "x1-e", None)])
    files = spark.createDataFrame([("/lake/3_gold/register/h.ndjson",), ("/lake/3_gold/x1/d1/h.ndjson",), ("/lake/3_gold/x9/h.ndjson",)], "gold_path string")
    got = {r["gold_path"]: (r["dataset"], r["index_id"]) for r in idx.resolve_settings(files, s).collect()}
    assert got == {"/lake/3_gold/register/h.ndjson": (None, "reg-h"), "/lake/3_gold/x1/d1/h.ndjson": ("d1", "x1-e"),
                   "/lake/3_gold/x9/h.ndjson": (None, None)}


def test_field_mapping_rules(spark):
    docs = docs_df(spark, [
        ("datasets", '{"publicaitons.1":{"abstract":"long text","pmid":"1"},"dataset.filename":"/a","ethics.1":{"date":"2020-01-01"}}', "/d"),
        ("free", '{"name":"x","n":3,"tags":["a","b"]}', "/f"),
    ])
    templates = spark.createDataFrame([("datasets", "mapping_datasets.json"), ("free", None)], "_index string, template string")
    got = {(r["_index"], r["path"]): r["type"] for r in idx.infer_field_mapping(docs.select("_index", F.parse_json("doc").alias("doc")), templates).collect()}
    assert got[("datasets", "publicaitons.1.abstract")] == "text"
    assert got[("datasets", "publicaitons.1.pmid")] == "keyword"
    assert got[("datasets", "ethics.1.date")] == "date"
    assert got[("free", "name")] == "text+keyword" and got[("free", "n")] == "long" and got[("free", "tags")] == "text+keyword"


def test_field_conflicts_and_counts(spark):
    rows = [("i", '{"a": 1, "d": "2020-01-01", "z": null}'), ("i", '{"a": "x", "d": "2020-01-02", "l": [{"k": 1}, {"k": 2}]}')]
    docs = spark.createDataFrame(rows, "_index string, doc string").select("_index", F.parse_json("doc").alias("doc"))
    templates = spark.createDataFrame([("i", None)], "_index string, template string")
    got = {r["path"]: (r["type"], r["conflict"], r["n_values"]) for r in idx.infer_field_mapping(docs, templates).collect()}
    assert got == {"a": ("text+keyword", True, 2), "d": ("date", False, 2), "l.k": ("long", False, 2)}


def test_fields_of_documents_in_one_file_are_typed_by_several_tasks(spark, monkeypatch):
    tasks = []
    leaves = idx.leaf_fields

    def watched(docs):
        tasks.append(docs.select(F.spark_partition_id()).distinct().count())
        return leaves(docs)

    monkeypatch.setattr(idx, "leaf_fields", watched)
    docs = spark.range(400).coalesce(1).select(F.lit("a").alias("_index"), F.parse_json(F.concat(F.lit('{"n": '), "id", F.lit("}"))).alias("doc"))
    found = idx.infer_field_mapping(docs, spark.createDataFrame([("a", None)], "_index string, template string"))
    assert [(r.path, r.type, r.n_values) for r in found.collect()] == [("n", "long", 400)]
    assert tasks[0] > 1
