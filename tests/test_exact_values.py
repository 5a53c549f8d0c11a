"""Values are read and written exactly as they stand; loads and streams neither lose nor double rows."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from cohortlake.functions.columns import double_code_text, parse_decimal
from cohortlake.operators import indices as idx
from cohortlake.operators.documents import dataset_documents
from cohortlake.operators.tables import cast_to_text
from cohortlake.operators.assays import olink_lines
from cohortlake.plans.register_jobs import merge_register
from cohortlake.sources.delimited import scan_olink_export, write_olink_export
from cohortlake.sources.documents import decode_yaml
from cohortlake.sources.lake_tables import read_table


def test_only_numbers_are_numbers(spark):
    texts = ["12d", "12f", "NaN", "Infinity", "1,5", " 7 ", "-.5", "1e3", "NA", "", None, "0x1", "1.2.3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    want = [None, None, None, None, 1.5, 7.0, -0.5, 1000.0, None, None, None, None, None]
    assert [r[0] for r in df.select(parse_decimal("t")).collect()] == want
    assert [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()] == want


def test_whole_doubles_print_without_a_fraction(spark):
    df = spark.createDataFrame([(3.0,), (2.5,), (1e15,), (-123456789012345680.0,), (None,)], "icd_o double")
    want = ["3", "2.5", "1000000000000000", "-123456789012345680", None]
    assert [r[0] for r in df.select(double_code_text("icd_o")).collect()] == want
    assert [r[0] for r in cast_to_text(df).collect()] == want


def test_tagged_yaml_values_stay_text():
    assert decode_yaml("a: !!timestamp 2020-01-01\nb: !!int 007\nc: !own x\n")[0] == '{"a": "2020-01-01", "b": "007", "c": "x"}'


def test_dataset_with_unreadable_description_keeps_its_row(spark):
    datasets = spark.createDataFrame([("p", "d", "m.yaml", "f.csv"), ("p", "e", "bad.yaml", "g.csv")], "project string, dataset string, meta_dataset_template string, filename string")
    docs = spark.createDataFrame([("m.yaml", '{"dataset": {"filename": "PLACEHOLDER"}}'), ("bad.yaml", None)], "path string, doc string")
    rows = {r.dataset: r.doc for r in dataset_documents(docs, datasets).collect()}
    assert set(rows) == {"d", "e"} and rows["e"] is None and "f.csv" in rows["d"]


def test_export_keeps_blanks_and_one_part_for_each_file(spark, scratch):
    lines = spark.createDataFrame([(f"f{i % 3}.csv", i, " 77 ") for i in range(60)], "source_file string, line_no long, NPX string").repartition(6)
    write_olink_export(lines, f"{scratch}/x", ("NPX",))
    assert {r.NPX for r in scan_olink_export(spark, f"{scratch}/x").collect()} == {" 77 "}
    assert len(glob.glob(f"{scratch}/x/*/part-*.csv")) == 3


def test_delivery_in_several_parts_loses_no_visit(spark, tables_dir, scratch):
    raw = read_table(spark, tables_dir, "register_rows")
    name = raw.first().source_file
    one = raw.where(F.col("source_file") == name)
    merge_register(one.where("line_no % 2 = 0"), f"{scratch}/r")
    stored = merge_register(one.where("line_no % 2 = 1"), f"{scratch}/r")
    assert stored.count() == one.select("pat_code").distinct().count()


def test_fields_of_any_depth_are_typed(spark):
    doc = '{"a":' * 9 + '[[{"b": 1}]]' + "}" * 9
    docs = spark.createDataFrame([("i", doc)], "_index string, doc string").select("_index", F.parse_json("doc").alias("doc"))
    assert [r.path for r in idx.leaf_fields(docs).collect()] == [".".join(["a"] * 9 + ["b"])]


@pytest.mark.parametrize("stop_at", range(1, 5))
def test_deletion_stopped_between_writes_can_be_repeated(spark, scratch, monkeypatch, stop_at):
    from pyspark.sql import DataFrameWriter

    settings = spark.createDataFrame([("i", "t")], "index_id string, index_mapping_template string")
    docs = spark.createDataFrame([("i", '{"a": 1}', "f1"), ("i", '{"a": 2}', "f1"), ("i", '{"a": 2}', "f2")], "_index string, doc string, source_file string")
    done, write = [], DataFrameWriter.parquet

    def stopping(self, path, *a, **k):
        write(self, path, *a, **k)
        done.append(path)
        if len(done) == stop_at:
            raise KeyboardInterrupt

    monkeypatch.setattr(type(docs.write), "parquet", stopping)
    with pytest.raises(KeyboardInterrupt):
        idx.load_documents(docs, f"{scratch}/i", settings)
        idx.delete_by_query(spark, f"{scratch}/i", idx.field("a", "int") == 2)
    monkeypatch.undo()
    if stop_at == 1:
        idx.load_documents(docs, f"{scratch}/i", settings)
    idx.delete_by_query(spark, f"{scratch}/i", idx.field("a", "int") == 2)
    assert [r[0] for r in idx.read_indices(spark, f"{scratch}/i").select(idx.field("a", "int")).collect()] == [1]


def test_export_writes_copies_of_a_line_once(spark, scratch):
    lines = spark.createDataFrame([(f"f{i % 3}.csv", i, "7") for i in range(60)], "source_file string, line_no long, NPX string")
    write_olink_export(olink_lines(lines.union(lines).repartition(6), by_file=True), f"{scratch}/x", ("NPX",), by_file=True)
    assert scan_olink_export(spark, f"{scratch}/x").count() == 60
    assert len(glob.glob(f"{scratch}/x/*/part-*.csv")) == 3
