"""Cohort questions on invented events, against brute-force answers, and their laws."""

from __future__ import annotations

import itertools
import random

from cohortlake.operators import cohorts


def events(spark, n_people=60, seed=7):
    """Invented events: individuals in random subsets of five datasets, with a hot dataset and repeats."""
    rnd = random.Random(seed)
    rows = []
    for p in range(n_people):
        for d in range(5):
            if rnd.random() < (0.9 if d == 0 else 0.3):
                for _ in range(rnd.randint(1, 3)):
                    rows.append((f"p{p:07d}", f"/lake/1_bronze/x/d{d}/f.csv"))
    rows.append((None, "/lake/1_bronze/x/d1/f.csv"))
    return spark.createDataFrame(rows, "subject_id string, dataset_filename string"), rows


def test_overlap_equals_pairwise_count(spark):
    df, rows = events(spark)
    members = {}
    for s, d in rows:
        if s is not None:
            members.setdefault(d, set()).add(s)
    want = {}
    for a, b in itertools.combinations(sorted(members), 2):
        shared = len(members[a] & members[b])
        if shared:
            want[(a, b)] = (len(members[a]), len(members[b]), shared)
    got = {(r["dataset_a"], r["dataset_b"]): (r["n_a"], r["n_b"], r["n_shared"]) for r in cohorts.dataset_overlap(df.repartition(4)).collect()}
    assert got == want
    assert all(s <= min(a, b) for a, b, s in got.values())


def test_approximations_are_close(spark):
    df, rows = events(spark, n_people=400)
    exact = {}
    for s, d in rows:
        if s is not None:
            exact.setdefault(d, set()).add(s)
    approx = {r["dataset_filename"]: r["approx_individuals"] for r in cohorts.approx_individuals_per_dataset(df).collect()}
    for d, ids in exact.items():
        assert abs(approx[d] - len(ids)) <= 0.05 * len(ids)
    pairs = {(r["dataset_a"], r["dataset_b"]): r["approx_shared"] for r in cohorts.approx_dataset_overlap(df).collect()}
    assert len(pairs) == 10
    for (a, b), est in pairs.items():
        shared = len(exact[a] & exact[b])
        assert abs(est - shared) <= max(10, 0.1 * shared)


def test_estimates_hold_for_small_overlaps_and_small_datasets(spark):
    big = spark.range(300_000).selectExpr("cast(id as string) AS subject_id", "'a' AS dataset_filename").union(
        spark.range(299_800, 600_000).selectExpr("cast(id as string)", "'b'"))
    pair = cohorts.approx_dataset_overlap(big).collect()
    assert [(r["dataset_a"], r["dataset_b"]) for r in pair] == [("a", "b")]
    assert abs(pair[0]["approx_shared"] - 200) <= 20
    assert all(abs(r["approx_individuals"] - n) <= 0.05 * n for r in cohorts.approx_individuals_per_dataset(big).collect()
               for n in [300_000 if r["dataset_filename"] == "a" else 300_200])
    small = spark.range(30_000).selectExpr("cast(id as string) AS subject_id", "cast(id % 2000 as string) AS dataset_filename")
    assert {r["approx_individuals"] for r in cohorts.approx_individuals_per_dataset(small).collect()} == {15.0}
    nobody = spark.createDataFrame([(None, "a"), ("p1", "b")], "subject_id string, dataset_filename string")
    assert {r[0]: r[1] for r in cohorts.approx_individuals_per_dataset(nobody).collect()} == {"a": 0.0, "b": 1.0}
    assert [r["approx_shared"] for r in cohorts.approx_dataset_overlap(nobody).collect()] == [0.0]


def test_repeat_individuals_ignore_null_dates(spark):
    import datetime as dt

    d1, d2 = dt.date(1800, 1, 1), dt.date(1801, 1, 1)
    df = spark.createDataFrame(
        [("a", d1), ("a", d1), ("a", d2), ("b", d1), ("b", None), ("c", None)], "subject_id string, event_date date"
    )
    got = [(r["subject_id"], r["n_dates"], r["first_date"], r["last_date"]) for r in cohorts.repeat_individuals(df).collect()]
    assert got == [("a", 2, d1, d2)]


def test_data_identifiers_both_kinds(spark):
    from cohortlake.operators.assays import data_identifiers

    # invented assay rows: protein lines with a repeated sample and a control; a sample sheet with a QC row
    ol = spark.createDataFrame([("/f", 3, "B"), ("/f", 1, "A"), ("/f", 2, "CONTROL_1"), ("/f", 4, "A")], "source_file string, line_no long, SampleID string")
    got = [(r["position"], r["data_id"]) for r in data_identifiers(ol, "OLINK").orderBy("position").collect()]
    assert got == [(1, "A"), (2, "B")]
    mb = spark.createDataFrame([("/w", 2, "S2", "Block1"), ("/w", 1, "Q", "QC"), ("/w", 3, "S3", "Block2")],
                               "source_file string, row_no int, PARENT_SAMPLE_NAME string, GROUP_NAME string")
    got = [(r["position"], r["data_id"]) for r in data_identifiers(mb, "Metabolon").orderBy("position").collect()]
    assert got == [(1, "S2"), (2, "S3")]
