"""Cohort questions over an event table: who is in which dataset, overlaps, repeat visits.

Every operator is one declarative plan. Aggregations combine on the map side
before they shuffle, so a dataset holding a third of all events costs one
partial aggregate per input partition, not one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import qcol
from cohortlake.operators.ordinal import ordinal


def dataset_file_counts(events: DataFrame, file_col: str = "dataset_filename") -> DataFrame:
    """Documents per dataset file, largest first, ties by file name; no cap."""
    return (
        events.filter(qcol(file_col).isNotNull())
        .groupBy(qcol(file_col).alias("dataset_filename"))
        .agg(F.count(F.lit(1)).alias("doc_count"))
        .orderBy(F.desc("doc_count"), F.asc("dataset_filename"))
    )


def terms_agg(df: DataFrame, field: str, size: int | None = None) -> DataFrame:
    """Buckets of a field: ``(key, doc_count)``, count descending then key; nulls skipped.

    ``size`` is the number of buckets reported (a top-k report); ``None`` lists all.
    """
    out = (
        df.filter(qcol(field).isNotNull())
        .groupBy(qcol(field).alias("key"))
        .agg(F.count(F.lit(1)).alias("doc_count"))
        .orderBy(F.desc("doc_count"), F.asc("key"))
    )
    return out if size is None else out.limit(size)


def individuals_per_dataset(events: DataFrame, file_col: str = "dataset_filename", id_col: str = "subject_id") -> DataFrame:
    """Every individual of every dataset file with their number of documents there."""
    return (
        events.filter(qcol(file_col).isNotNull() & qcol(id_col).isNotNull())
        .groupBy(qcol(file_col).alias("dataset_filename"), qcol(id_col).alias("subject_id"))
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )


def dataset_members(events: DataFrame, file_col: str = "dataset_filename", id_col: str = "subject_id") -> DataFrame:
    """Distinct ``(dataset, subject_id)`` pairs with both values present."""
    return (
        events.filter(qcol(file_col).isNotNull() & qcol(id_col).isNotNull())
        .select(qcol(file_col).alias("dataset"), qcol(id_col).alias("subject_id"))
        .distinct()
    )


def shared_members(members: DataFrame) -> DataFrame:
    """``(dataset_a, dataset_b, n_shared)`` for each pair of datasets that share someone.

    ``members`` holds distinct ``(subject_id, dataset)``. Instead of joining
    members to themselves (one pair per individual and pair of their datasets),
    individuals are first grouped by the exact set of datasets they belong to.
    Pairs are then expanded once per distinct membership pattern and weighted by
    how many individuals share it, so the work grows with the number of
    patterns, not with the individuals. A row never holds more than one pattern.
    """
    patterns = (
        members.groupBy("subject_id")
        .agg(F.array_sort(F.collect_list("dataset")).alias("sets"))
        .filter(F.size("sets") >= 2)
        .groupBy("sets")
        .agg(F.count(F.lit(1)).alias("n_people"))
    )
    firsts = patterns.select("sets", "n_people", F.posexplode("sets").alias("i", "dataset_a"))
    pairs = firsts.select("dataset_a", "n_people", F.explode(F.slice("sets", F.col("i") + 2, F.size("sets"))).alias("dataset_b"))
    return pairs.groupBy("dataset_a", "dataset_b").agg(F.sum("n_people").alias("n_shared"))


def dataset_overlap(events: DataFrame, file_col: str = "dataset_filename", id_col: str = "subject_id") -> DataFrame:
    """For each pair of datasets sharing someone: both sizes and the number shared."""
    members = dataset_members(events, file_col, id_col)
    sizes = members.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    sa = sizes.select(F.col("dataset").alias("dataset_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("dataset").alias("dataset_b"), F.col("n").alias("n_b"))
    return shared_members(members).join(sa, "dataset_a").join(sb, "dataset_b").select(
        "dataset_a", "dataset_b", "n_a", "n_b", F.col("n_shared").cast("long").alias("n_shared")
    )


def approx_individuals_per_dataset(events: DataFrame, file_col: str = "dataset_filename", id_col: str = "subject_id",
                                   lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct individuals per dataset file, from one theta sketch per dataset.

    A sketch is exact up to ``2**lg_nom_entries`` individuals, so small datasets
    have no error at all; beyond that the standard error is below 1% (0.8% at 14).
    """
    sketch = F.theta_sketch_agg(qcol(id_col), lg_nom_entries)
    return events.filter(qcol(file_col).isNotNull()).groupBy(qcol(file_col).alias("dataset_filename")).agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_individuals")
    )


def approx_dataset_overlap(events: DataFrame, file_col: str = "dataset_filename", id_col: str = "subject_id") -> DataFrame:
    """Shared individuals for every pair of datasets, overlapping or not.

    A sketch of a large dataset cannot tell a small overlap from none, so the
    shared number is counted over membership patterns (see ``shared_members``),
    which also avoids comparing members pair by pair. Pairs without a common
    member come from numbering the datasets and joining each to every later
    number, an equi-join whose output is exactly the report's rows.
    """
    names = events.filter(qcol(file_col).isNotNull()).select(qcol(file_col).alias("dataset")).distinct()
    numbered = ordinal(names, (), ("dataset",), "k")
    # each dataset b lists the numbers below its own; joining them to dataset a gives every pair once
    below = numbered.filter("k > 1").select(F.col("dataset").alias("dataset_b"), F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("k"))
    pairs = below.join(numbered.withColumnRenamed("dataset", "dataset_a"), "k").select("dataset_a", "dataset_b")
    shared = shared_members(dataset_members(events, file_col, id_col))
    return pairs.join(shared, ["dataset_a", "dataset_b"], "left").select(
        "dataset_a", "dataset_b", F.coalesce("n_shared", F.lit(0)).cast("double").alias("approx_shared")
    )


def repeat_individuals(events: DataFrame, min_dates: int = 2, id_col: str = "subject_id", date_col: str = "event_date") -> DataFrame:
    """Individuals with events on at least ``min_dates`` distinct dates; null dates ignored."""
    return (
        events.filter(qcol(id_col).isNotNull() & qcol(date_col).isNotNull())
        .select(qcol(id_col).alias("subject_id"), qcol(date_col).alias("d"))
        .distinct()
        .groupBy("subject_id")
        .agg(F.count(F.lit(1)).alias("n_dates"), F.min("d").alias("first_date"), F.max("d").alias("last_date"))
        .filter(F.col("n_dates") >= min_dates)
    )


def event_tally(events: DataFrame, id_col: str = "subject_id", date_col: str = "event_date",
                setting_col: str = "event_setting") -> DataFrame:
    """Documents per event, an event being (individual, date, setting); nulls form their own groups."""
    return events.groupBy(
        qcol(id_col).alias("subject_id"), qcol(date_col).alias("event_date"), qcol(setting_col).alias("event_setting")
    ).agg(F.count(F.lit(1)).alias("n_docs"))


def individual_timeline(events: DataFrame, individuals: DataFrame) -> DataFrame:
    """Each individual's presence in the lake: events, datasets, first and last date, and whether known."""
    per = events.filter(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("dataset_filename").alias("n_datasets"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    ref = individuals.select("subject_id", F.lit(True).alias("in_reference")).distinct()
    out = per.join(ref, "subject_id", "full_outer")
    return out.select(
        "subject_id",
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("n_datasets", F.lit(0)).cast("long").alias("n_datasets"),
        "first_date",
        "last_date",
        F.coalesce("in_reference", F.lit(False)).alias("in_reference"),
    )


def case_control_counts(samples: DataFrame) -> DataFrame:
    """Distinct cases, controls and others among each dataset file's individuals, and its rows."""
    cc = F.col("case_control")
    sid = F.col("subject_id")
    return samples.groupBy("dataset_filename").agg(
        F.count_distinct(F.when(cc == "case", sid)).alias("n_case"),
        F.count_distinct(F.when(cc == "control", sid)).alias("n_control"),
        F.count_distinct(F.when(cc.isNull() | ~cc.isin("case", "control"), sid)).alias("n_other"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def subcohort_visit_counts(register: DataFrame) -> DataFrame:
    """Visits, individuals and date span of each sub-cohort of the current register."""
    return register.groupBy("delproj").agg(
        F.count("pat_code").alias("n_visits"),
        F.count_distinct("subject_id").alias("n_individuals"),
        F.min("pdatum").alias("first_date"),
        F.max("pdatum").alias("last_date"),
    )


def events_for_datasets(events: DataFrame, datasets: DataFrame, predicate=None, file_col: str = "dataset_filename") -> DataFrame:
    """Events of the datasets that satisfy ``predicate`` (a Column on ``datasets``), as a semi join on the file."""
    chosen = datasets if predicate is None else datasets.filter(predicate)
    return events.join(chosen.select(qcol(file_col)).distinct(), file_col, "left_semi")
