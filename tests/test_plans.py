"""Plan properties: column pruning and pushed filters reach the Parquet scan, top-k limits run before the shuffle."""

from __future__ import annotations

from cohortlake.plans import cohort_questions, lake_jobs, register_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_register_scan_reads_only_needed_columns(spark, tables_dir):
    plan = plan_of(cohort_questions.dataset_file_counts(spark, tables_dir))
    register_scans = [s for s in plan.split("FileScan") if "register_rows" in s]
    assert register_scans
    for s in register_scans:
        schema = s.split("ReadSchema:")[1].split("\n")[0]
        assert "pdatum" in schema and "skol" not in schema and "blods0" not in schema


def test_prefix_search_is_pushed_to_the_scan(spark, tables_dir):
    plan = plan_of(lake_jobs.wildcard_filename_search(spark, tables_dir))
    assert "StringStartsWith(dataset_filename,/lake/1_bronze/x1/)" in plan


def test_quota_limit_runs_before_the_shuffle(spark, tables_dir):
    df = register_jobs.first_n_per_subcohort(spark, tables_dir)
    df.collect()
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_line_uses_an_aggregate_not_a_window(spark, tables_dir):
    plan = plan_of(register_jobs.register_bmi_check(spark, tables_dir))
    assert "Window" not in plan and "partial_max" in plan
