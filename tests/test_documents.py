"""YAML decoding keeps scalars as text; flattening and record extraction on small invented descriptions."""

from __future__ import annotations

import json

from cohortlake.operators import documents as d
from cohortlake.sources.documents import decode_yaml, scan_yaml_documents

# An invented dataset description in both PI shapes' neighbourhood; names and numbers are made up for the test.
DESCRIPTION = """comment_lake: a  b
subject_terms: [ Alpha Beta , gamma, '', DELTA]
PI:
  1:
    name: Åsa Ek
    email: asa@example.org
  2:
    name: Bo Lund
ethics:
  comment: note
  1:
    type: main
    dnr: 2001/1-1
    date: 2020-01-01
  2:
    type: amendment
    dnr: ~
    date: 2021-02-03
    comment: later
publicaitons:
  1:
    doi: 10.1/x
    pmid: '007'
    abstract: >
      Cardiac lipid
      profile  words
dataset:
  filename: PLACEHOLDER_FILENAME
  datatype: metabolomics
  analytics_platform: Metabolon
"""
SINGLE_PI = """subject_terms: lone term
PI:
  name: Cy Berg
ethics:
  comment: only a note
dataset:
  filename: PLACEHOLDER_FILENAME
  datatype: proteomics
"""


def docs_df(spark):
    files = spark.createDataFrame(
        [("/lake/templates/p1/meta_dataset_a.yaml", DESCRIPTION), ("/lake/templates/p1/meta_dataset_b.yaml", SINGLE_PI),
         ("/lake/templates/p1/broken.yaml", "a: [unclosed")],
        "path string, body string",
    )
    return scan_yaml_documents(files)


def test_scalars_stay_text():
    doc, keys = decode_yaml("a: 2020-01-01\n1: yes\nb: ~\nc:\nd: 3.0\ne: 0012\n")
    assert json.loads(doc) == {"a": "2020-01-01", "1": "yes", "b": None, "c": None, "d": "3.0", "e": "0012"}
    assert keys == ["a", "1", "b", "c", "d", "e"]
    assert decode_yaml("a: [unclosed") == (None, None)


def test_scan_kinds_and_invalid_files(spark):
    rows = {r["path"]: r for r in docs_df(spark).collect()}
    assert rows["/lake/templates/p1/meta_dataset_a.yaml"]["kind"] == "dataset"
    assert rows["/lake/templates/p1/broken.yaml"]["doc"] is None and rows["/lake/templates/p1/broken.yaml"]["kind"] == "other"
    assert rows["/lake/templates/p1/meta_dataset_b.yaml"]["top_keys"] == ["subject_terms", "PI", "ethics", "dataset"]


def test_investigators_in_both_shapes(spark):
    got = sorted((r["path"][-6:], r["pi_no"], r["name"], r["email"]) for r in d.investigators(docs_df(spark)).collect())
    assert got == [("a.yaml", "1", "Åsa Ek", "asa@example.org"), ("a.yaml", "2", "Bo Lund", None), ("b.yaml", None, "Cy Berg", None)]


def test_ethics_and_publications(spark):
    eth = sorted((r["approval_no"], r["type"], r["dnr"], r["date"], r["comment"]) for r in d.ethics_approvals(docs_df(spark)).collect())
    assert eth == [("1", "main", "2001/1-1", "2020-01-01", None), ("2", "amendment", None, "2021-02-03", "later")]
    pubs = [(r["pub_no"], r["doi"], r["pmid"], r["abstract_words"]) for r in d.publications(docs_df(spark)).collect()]
    assert pubs == [("1", "10.1/x", "007", 4)]


def test_subject_terms_lowercase_trim_and_single_text(spark):
    terms = sorted((r["path"][-6:], r["term"]) for r in d.subject_terms(docs_df(spark)).collect())
    assert terms == [("a.yaml", "alpha beta"), ("a.yaml", "delta"), ("a.yaml", "gamma"), ("b.yaml", "lone term")]


def test_dataset_document_is_flat_and_stamped(spark):
    decoded = docs_df(spark).select("path", "doc")
    datasets = spark.createDataFrame(
        [("p1", "d1", "metabolon", "a+b.XLSX", 1, "/lake/templates/p1/meta_dataset_a.yaml"),
         ("p1", None, "register", "r_*.tsv", None, "/lake/templates/p1/meta_dataset_b.yaml")],
        "project string, dataset string, data_type string, filename string, seed int, meta_dataset_template string",
    )
    out = {r["dataset"]: r for r in d.dataset_documents(decoded, datasets).collect()}
    a = json.loads(out["d1"]["doc"])
    assert a["dataset.filename"] == "/lake/1_bronze/p1/d1/a+b.XLSX"
    assert a["subject_terms1"] == "Alpha Beta" and a["subject_terms4"] == "DELTA"
    assert a["PI.1"] == {"name": "Åsa Ek", "email": "asa@example.org"}
    assert a["ethics.comment"] == "note" and a["ethics.2"]["dnr"] is None
    assert out["d1"]["analytics_platform"] == "Metabolon" and out["d1"]["n_fields"] == len(a)
    b = json.loads(out[None]["doc"])
    assert b["subject_terms"] == "lone term" and b["PI.name"] == "Cy Berg"
    assert b["dataset.filename"] == "/lake/1_bronze/p1/r_*.tsv" and out[None]["analytics_platform"] is None


def test_fields_with_one_name_are_listed(spark):
    docs = spark.createDataFrame([(1, '{"PI": ["a", "b"], "PI1": "z", "e": {}, "n": null, "one": [{"x": 1}], "l": []}'), (2, None), (3, "{}")], "n int, doc string")
    rows = d.flatten_document(docs, ["n"]).selectExpr("n", "key", "to_json(value) AS value").collect()
    assert [tuple(r) for r in rows] == [(1, "PI1", '["a","z"]'), (1, "PI2", '"b"'), (1, "n", "null"), (1, "one", '{"x":1}')]


def test_vardict_rows_one_per_alias(spark):
    # an invented variable dictionary with numbering gaps and the three alias shapes
    body = """dataset:
  filename: PLACEHOLDER_FILENAME
var1:
  id: a
  aliases: null
  unit: kg
var3:
  id: b
  aliases: b1
var7:
  id: c
  aliases: [c1, c2]
"""
    files = spark.createDataFrame([("/lake/templates/r/meta_x_vardict.yaml", body)], "path string, body string")
    rows = sorted((r["var"], r["id"], r["alias"], r["unit"]) for r in d.vardict_rows(scan_yaml_documents(files)).collect())
    assert rows == [("var1", "a", None, "kg"), ("var3", "b", "b1", None), ("var7", "c", "c1", None), ("var7", "c", "c2", None)]
