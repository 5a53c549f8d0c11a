"""Register typing, quarantine, the latest-line rule and type inference on small invented deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from cohortlake.operators import register as reg

COLS = reg.REGISTER_COLUMNS


def raw_rows(spark, rows):
    """Invented register lines: dicts of raw text values; missing columns are 'NA'."""
    full = []
    for r in rows:
        d = {c: "NA" for c in COLS}
        d.update({k: v for k, v in r.items() if k in COLS})
        full.append(Row(source_file=r["source_file"], line_no=r["line_no"], **{c: d[c] for c in COLS},
                        file_mtime=r.get("file_mtime", dt.datetime(2023, 1, 1))))
    return spark.createDataFrame(full)


def test_typing_rule(spark):
    df = raw_rows(spark, [
        dict(source_file="/d1.tsv", line_no=1, subject_id=" p0000001 ", pat_code="2000000001", weight="70,5",
             height=" 180 ", bmi="9999", pdatum="1799-02-28", q_date="1799-02-30", sambo="1", sex="M"),
        dict(source_file="/d1.tsv", line_no=2, subject_id="p2", pat_code="2", weight="", height="abc",
             pdatum="17990228", q_date="NA", sambo="x"),
    ])
    out = {r["line_no"]: r for r in reg.type_register(df).collect()}
    a, b = out[1], out[2]
    assert a["subject_id"] == "p0000001" and a["weight"] == 70.5 and a["height"] == 180.0 and a["bmi"] == 9999.0
    assert a["pdatum"] == dt.date(1799, 2, 28) and a["q_date"] is None and a["sambo"] == 1 and a["sex"] == "M"
    assert b["weight"] is None and b["height"] is None and b["pdatum"] is None and b["sambo"] is None


def test_quarantine_reports_failing_cells_and_empty_dates(spark):
    df = raw_rows(spark, [
        dict(source_file="/d1.tsv", line_no=1, pat_code="1", weight="7,1", pdatum="1800-01-01", height="8888"),
        dict(source_file="/d1.tsv", line_no=2, pat_code="2", weight="seven", pdatum=" "),
        dict(source_file="/d2.tsv", line_no=2, pat_code="2", weight="seven", pdatum="1800-13-01"),
    ])
    got = sorted((r["source_file"], r["line_no"], r["column"], r["raw_value"]) for r in reg.register_quarantine(df).collect())
    assert got == [
        ("/d1.tsv", 2, "pdatum", " "),
        ("/d1.tsv", 2, "weight", "seven"),
        ("/d2.tsv", 2, "pdatum", "1800-13-01"),
        ("/d2.tsv", 2, "weight", "seven"),
    ]


def test_latest_line_wins_and_order_does_not_matter(spark):
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1)
    rows = [
        dict(source_file="/a.tsv", line_no=1, pat_code="7", weight="1", file_mtime=t1),
        dict(source_file="/b.tsv", line_no=9, pat_code=" 7 ", weight="2", file_mtime=t2),
        dict(source_file="/c.tsv", line_no=1, pat_code="7", weight="3", file_mtime=t2),
        dict(source_file="/c.tsv", line_no=3, pat_code="7", weight="4", file_mtime=t2),
        dict(source_file="/a.tsv", line_no=2, pat_code="8", weight="5", file_mtime=t1),
    ]
    cur = {r["pat_code"]: r for r in reg.current_register(raw_rows(spark, rows)).collect()}
    assert cur["7"]["weight"] == 4.0 and cur["7"]["source_file"] == "/c.tsv" and cur["7"]["line_no"] == 3
    assert cur["8"]["weight"] == 5.0
    again = {r["pat_code"]: r["weight"] for r in reg.current_register(raw_rows(spark, rows[::-1]).repartition(3)).collect()}
    assert again == {"7": 4.0, "8": 5.0}


def test_hot_visit_code_is_reduced_before_the_shuffle(spark):
    rows = [dict(source_file=f"/f{i % 3}.tsv", line_no=i, pat_code="1", weight=str(i)) for i in range(300)]
    rows.append(dict(source_file="/f9.tsv", line_no=1, pat_code="2", weight="1"))
    df = reg.current_register(raw_rows(spark, rows))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    cur = {r["pat_code"]: (r["source_file"], r["line_no"]) for r in df.collect()}
    assert cur["1"] == ("/f2.tsv", 299)


def test_infer_types(spark):
    df = raw_rows(spark, [
        dict(source_file="/a", line_no=1, pat_code="2000000001", height="1.5", weight="1,5", pdatum="1800-01-01", sambo="-3"),
        dict(source_file="/a", line_no=2, pat_code="2000000002", height="2", weight="2", pdatum="1800-02-30", sambo="NA"),
    ])
    got = {r["column"]: (r["inferred_type"], r["n_values"], r["n_missing"]) for r in reg.infer_column_types(df).collect()}
    assert got["pat_code"] == ("int", 2, 0)
    assert got["height"] == ("double", 2, 0)
    assert got["weight"] == ("string", 2, 0)
    assert got["pdatum"] == ("string", 2, 0)
    assert got["sambo"] == ("int", 1, 1)
    assert got["stg"] == ("string", 0, 2)
