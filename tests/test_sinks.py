"""Round trips of the writers through their readers; compared as values, JSON after parsing."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cohortlake.operators.assays import OLINK_TEXT_COLUMNS, olink_export_lines
from cohortlake.sources.bulk import encode_document, scan_bulk_ndjson, write_bulk_ndjson
from cohortlake.sources.delimited import (
    decimal_comma,
    scan_olink_export,
    scan_tsv_inferred,
    scan_tsv_typed,
    write_olink_export,
    write_tsv,
)


def test_tsv_round_trip_with_na_and_old_dates(spark, scratch):
    df = spark.createDataFrame(
        [("p1", 3.5, dt.date(1799, 1, 2), "007"), ("p2", None, None, None)], "id string, w double, d date, code string"
    )
    write_tsv(df.repartition(2), f"{scratch}/t.tsv")
    back = scan_tsv_typed(spark, f"{scratch}/t.tsv", {"id": "c", "w": "n", "d": "D", "code": "c"})
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = scan_tsv_inferred(spark, f"{scratch}/t.tsv", text_cols=("code",))
    assert dict(inferred.dtypes)["code"] == "string" and dict(inferred.dtypes)["w"] == "double"


def test_tsv_keeps_any_text(spark, scratch):
    texts = ["NA", "\\NA", "\\\\NA", "", " a ", "a\tb", '"start', 'in "quotes"', '"both"', "back\\slash\\", "two\nlines", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    write_tsv(df, f"{scratch}/t.tsv")
    back = scan_tsv_typed(spark, f"{scratch}/t.tsv", {"t": "c", "n": "int"}, multi_line=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_decimal_comma_for_numbers_only(spark):
    df = spark.createDataFrame([(3.0, 2.25, "1.5", 4)], "a double, b double, t string, i int")
    assert decimal_comma(df).first().asDict() == {"a": "3", "b": "2,25", "t": "1.5", "i": "4"}


def test_bulk_ndjson_round_trip(spark, scratch):
    ev = spark.createDataFrame([("p1", dt.date(1800, 5, 6), None, 2.0), ("p2", None, "x", None), ("p1", dt.date(1800, 5, 6), None, 2.0)],
                               "subject_id string, event_date date, data_id string, w double")
    doc = encode_document(ev.withColumnRenamed("data_id", "dataset.filename"))
    docs = ev.withColumnRenamed("data_id", "dataset.filename").select(F.lit("idx-a").alias("_index"), doc.alias("doc"))
    write_bulk_ndjson(docs.repartition(3), f"{scratch}/bulk")
    back = scan_bulk_ndjson(spark, f"{scratch}/bulk")
    got = sorted((r["_index"], json.dumps(json.loads(r["doc"]), sort_keys=True)) for r in back.collect())
    want = sorted(("idx-a", json.dumps(json.loads(r["doc"]), sort_keys=True)) for r in docs.collect())
    assert got == want
    first = json.loads(docs.first()["doc"])
    assert first["event_date"] == "1800-05-06" and "dataset.filename" in first and first["dataset.filename"] is None


def test_bulk_pairs_stay_together_in_any_split(spark, scratch):
    docs = [('a', '{"n": %d, "index": {"_index": "no"}, "t": "x\\n{\\"index\\":"}' % i) for i in range(40)] + [("b", '{"n": 40}')]
    spark.createDataFrame([("".join(f'{{"index":{{"_index":"{i}"}}}}\n{d}\n' for i, d in docs),)], "value string").coalesce(1).write.text(f"{scratch}/bulk")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "97")
    try:
        back = scan_bulk_ndjson(spark, f"{scratch}/bulk")
        assert back.rdd.getNumPartitions() > 10
        assert sorted((r["_index"], r["doc"]) for r in back.collect()) == sorted(docs)
    finally:
        spark.conf.set(name, before)


def test_olink_export_round_trip(spark, scratch):
    # invented protein-panel lines with decimal commas and a missing NPX
    vals = [["1001", "1", "OID1", "P1", "A1", "0,1", "Panel A", "v1", "Plate1", "Pass", "0,5", "3,25", "Intensity"],
            ["CONTROL_POOL", "2", "OID1", "P1", "A1", "0,1", "Panel A", "v1", "Plate1", "Warning", "0,5", None, "Intensity"]]
    rows = [("/lake/1_bronze/x/d/f.csv", i + 1, *v) for i, v in enumerate(vals)]
    schema = "source_file string, line_no long, " + ", ".join(f"`{c}` string" for c in OLINK_TEXT_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    write_olink_export(df, f"{scratch}/exp")
    back = scan_olink_export(spark, f"{scratch}/exp")
    assert sorted(tuple(r[c] for c in OLINK_TEXT_COLUMNS) for r in back.collect()) == sorted(tuple(v) for v in vals)
    quoted = df.limit(1).withColumn("Assay", F.explode(F.array(F.lit('"start'), F.lit('"both"'), F.lit("back\\"))))
    write_olink_export(quoted, f"{scratch}/quoted")
    assert {r["Assay"] for r in scan_olink_export(spark, f"{scratch}/quoted").where("NPX = '3,25'").collect()} == {'"start', '"both"', "back\\"}
    lines = {r["line_no"]: r["line"] for r in olink_export_lines(df).collect()}
    assert [None if x == "NA" else x for x in lines[2].split(";")] == vals[1]


def test_whole_doubles_have_no_fraction_in_documents(spark):
    df = spark.createDataFrame([(3.0, 2.25, -0.5, 12345678.0, '":4.0,', None)], "a double, b double, c double, d double, t string, e double")
    doc = df.select(encode_document(df)).first()[0]
    assert json.loads(doc) == {"a": 3, "b": 2.25, "c": -0.5, "d": 12345678, "t": '":4.0,', "e": None}
    assert '"a":3,' in doc and ".0E" not in doc
