"""Whole-lake jobs without a SQL statement, checked against brute-force answers and their laws at sf0.01."""

from __future__ import annotations

import json

import yaml

from oracle import duck
from cohortlake.plans import cohort_questions, document_jobs, gold_jobs, lake_jobs, register_jobs
from cohortlake.sources.documents import TextLoader


def _platform_files(con, platform="Metabolon"):
    bodies = dict(con.sql("SELECT path, body FROM meta_files").fetchall())
    files = set()
    for project, dataset, filename, template in con.sql(
            "SELECT project, dataset, filename, meta_dataset_template FROM lake_datasets").fetchall():
        try:
            doc = yaml.load(bodies.get(template, ""), Loader=TextLoader) or {}
        except yaml.YAMLError:
            continue
        ds = doc.get("dataset") if isinstance(doc, dict) else None
        if isinstance(ds, dict) and ds.get("analytics_platform") == platform:
            files.add("/".join(["/lake/1_bronze", project] + ([dataset] if dataset else []) + [filename]))
    return files


def test_platform_samples_and_tally(spark, tables_dir):
    con = duck(tables_dir)
    files = _platform_files(con)
    want = sorted(con.sql("SELECT subject_id, CAST(event_date AS VARCHAR), sample_setting, data_id, dataset_filename FROM sample_events").fetchall(),
                  key=str)
    want = sorted([r for r in want if r[4] in files], key=str)
    got = sorted([(r[0], None if r[1] is None else str(r[1]), r[2], r[3], r[4])
                  for r in document_jobs.platform_samples(spark, tables_dir).collect()], key=str)
    assert got == want
    tally = document_jobs.platform_event_tally(spark, tables_dir)
    assert tally.groupBy().sum("n_docs").first()[0] == len(want)


def test_event_documents_round_trip(spark, tables_dir):
    con = duck(tables_dir)
    docs = lake_jobs.encode_event_documents(spark, tables_dir).collect()
    rows = con.sql("SELECT * FROM sample_events").fetchall()
    cols = [d[0] for d in con.sql("DESCRIBE sample_events").fetchall()]
    want = sorted(json.dumps({("dataset." + c[8:] if c.startswith("dataset_") else c):
                              (None if v is None else str(v)) for c, v in zip(cols, r)}, sort_keys=True) for r in rows)
    got = sorted(json.dumps({k: (None if v is None else str(v)) for k, v in json.loads(d["doc"]).items()}, sort_keys=True) for d in docs)
    assert got == want
    assert all(json.loads(d["action"]) == {"index": {"_index": d["_index"]}} for d in docs if d["_index"] is not None)


def test_data_view_filters_like_single_indices(spark, tables_dir):
    view = gold_jobs.data_view_events(spark, tables_dir).cache()
    per = {r["_index"]: r["n"] for r in view.groupBy("_index").count().withColumnRenamed("count", "n").collect()}
    assert all(i.endswith("--sample--events") for i in per)
    con = duck(tables_dir)
    n_visits = con.sql("SELECT count(DISTINCT trim(pat_code)) FROM register_rows").fetchall()[0][0]
    assert per["register--health--sample--events"] == n_visits
    assert sum(per.values()) == n_visits + con.sql("SELECT count(*) FROM sample_events").fetchall()[0][0]
    one = view.filter(view["_index"] == "register--health--sample--events").count()
    assert one == per["register--health--sample--events"]


def test_gold_manifest_matches_loaded_counts(spark, tables_dir):
    manifest = gold_jobs.build_gold_indices(spark, tables_dir)
    by_index = {r["index_id"]: r["n"] for r in manifest.groupBy("index_id").sum("n_docs").withColumnRenamed("sum(n_docs)", "n").collect()}
    loaded = {r["index_id"]: r["n_docs"] for r in gold_jobs.load_indices(spark, tables_dir).collect()}
    assert {k: v for k, v in loaded.items() if v} == by_index
    files = {r["dataset_filename"]: r["doc_count"] for r in cohort_questions.dataset_file_counts(spark, tables_dir).collect()}
    assert sum(v for k, v in loaded.items() if k.endswith("--sample--events") and not k.startswith("register")) == \
        sum(v for k, v in files.items() if not k.startswith("/lake/1_bronze/register/"))


def test_analyte_catalog_counts(spark, tables_dir):
    con = duck(tables_dir)
    want = con.sql("""
        SELECT (SELECT count(*) FROM (SELECT DISTINCT a.source_file, a.CHEM_ID FROM analyte_annotations a
                 JOIN lake_datasets d ON a.source_file = '/lake/1_bronze/' || d.project || '/' || d.dataset || '/' || d.filename
                 WHERE d.data_type = 'metabolon'))
             + (SELECT count(*) FROM (SELECT DISTINCT o.source_file, OlinkID, UniProt, Assay, Panel FROM olink_rows o
                 JOIN lake_datasets d ON o.source_file = '/lake/1_bronze/' || d.project || '/' || d.dataset || '/' || d.filename
                 WHERE d.data_type = 'olink'))""").fetchall()[0][0]
    assert gold_jobs.curate_analyte_catalog(spark, tables_dir).count() == want


def test_assembled_register_covers_every_reference_visit(spark, tables_dir):
    out = register_jobs.assemble_register(spark, tables_dir)
    visits = spark.read.parquet(f"{tables_dir}/individuals.parquet").selectExpr(
        "count(vip40_date) + count(vip50_date) + count(vip60_date)").first()[0]
    rows = out.collect()
    assert sum(r["delproj"] == "VIP" for r in rows) == visits
    assert {r["sex"] for r in rows if r["delproj"] == "MA"} == {"f"}
    codes = [r["pat_code"] for r in rows if r["pat_code"] is not None]
    assert len(set(codes)) == len(codes)
    for r in rows:
        if r["weight"] is not None and r["height"]:
            assert abs(r["bmi"] - r["weight"] / (r["height"] / 100) ** 2) < 1e-9


def test_assembled_register_by_hand(spark):
    import datetime as dt

    from cohortlake.operators.assembly import assemble
    from cohortlake.operators.register import REGISTER_COLUMNS, REGISTER_TYPES

    day = dt.date
    people = spark.createDataFrame(
        [("p0000001", "m", 200.0, day(1800, 1, 1), 80.0, None, 84.0, day(1801, 6, 1)), ("p0000002", "f", 100.0, None, None, day(1810, 1, 1), 50.0, None),
         ("p0000003", "m", 180.0, None, None, None, None, None)],
        "subject_id string, sex string, height double, vip40_date date, vip40_weight double, vip50_date date, vip50_weight double, vip60_date date")
    lines = [  # the second line is nearest to both visits of the first individual, and nearer to the later one
        {"pat_code": "1", "subject_id": "p0000001", "delproj": "VIP", "pdatum": day(1790, 1, 1), "skol": 4.0},
        {"pat_code": "2", "subject_id": "p0000001", "delproj": "VIP", "pdatum": day(1801, 5, 30), "q_date": day(1801, 5, 28), "skol": 5.0},
        {"pat_code": "3", "subject_id": "p0000002", "delproj": "MA", "pdatum": day(1791, 1, 1), "skol": 6.0},
        {"pat_code": "4", "subject_id": "p0000002", "delproj": "MA", "pdatum": day(1790, 1, 1), "skol": 7.0},
        {"pat_code": "5", "subject_id": "p0000003", "delproj": "MA", "pdatum": day(1790, 1, 1)},
        {"pat_code": "6", "subject_id": "p0000003", "delproj": "MO", "pdatum": day(1793, 1, 1)},
        {"pat_code": "7", "subject_id": "p0000001", "delproj": "MO", "pdatum": day(1792, 1, 1)},
        {"pat_code": "8", "subject_id": "p0000009", "delproj": "MO", "pdatum": day(1792, 1, 1)}]
    register = spark.createDataFrame([tuple(x.get(c) for c in REGISTER_COLUMNS) for x in lines],
                                     ", ".join(f"{c} {REGISTER_TYPES[c]}" for c in REGISTER_COLUMNS))
    rows = assemble(people, register, {"MA": 5, "MO": 1}).collect()
    got = {(r["delproj"], r["subject_id"], r["pdatum"]): r for r in rows}
    assert len(rows) == 5 and set(got) == {
        ("VIP", "p0000001", day(1800, 1, 1)), ("VIP", "p0000001", day(1801, 6, 1)), ("VIP", "p0000002", day(1810, 1, 1)),
        ("MA", "p0000002", day(1790, 1, 1)), ("MO", "p0000001", day(1792, 1, 1))}
    early, late = got["VIP", "p0000001", day(1800, 1, 1)], got["VIP", "p0000001", day(1801, 6, 1)]
    assert (early["pat_code"], early["weight"], early["bmi"]) == (None, 80.0, 20.0)
    assert (late["pat_code"], late["skol"], late["weight"]) == ("2", 5.0, None)
    assert late["q_date"] == day(1801, 6, 3)  # the gap of two days is added
    woman = got["MA", "p0000002", day(1790, 1, 1)]
    assert (woman["pat_code"], woman["skol"], woman["bmi"]) == ("4", 7.0, 50.0)
    assert got["VIP", "p0000002", day(1810, 1, 1)]["pat_code"] is None and got["MO", "p0000001", day(1792, 1, 1)]["weight"] == 84.0
